"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import phrases


def _plain(rows, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] == a}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("budget", [50, 1_000_000])
def test_collocations_are_those_of_a_plain_count(spark, budget):
    rnd = random.Random(8)
    names = ["New York City", "hot dog", "é è É", "a a a", "x\x00y z"]
    rows = []
    for i in range(400):
        words = [rnd.choice(["the", "of", "and", "to", *names]) for _ in range(rnd.randint(0, 12))]
        marks = [rnd.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in words]
        rows.append((rnd.choice(["en", "en", "fr", None]), "".join(w + m for w, m in zip(words, marks)), "n", 1))
    rows += [("en", None, None, None), ("de", "", None, None), rows[0], rows[0], ("en", "to go " * 3000, None, None)]
    docs = spark.createDataFrame(rows, "lang string, text string, word string, code int").repartition(5)
    want = _plain([r[:2] for r in rows], 15, 12)
    assert len({r[0] for r in want}) == 3
    got = phrases.collocations(docs, min_count=15, top=12, budget=budget)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_nothing_to_count(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
