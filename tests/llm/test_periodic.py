"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import periodic


def _runs(words, min_length):
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            begin = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - begin + period
            if length >= max(min_length, 2 * period) and not any(
                (begin, length) == (b, n) for b, n, _ in found
            ):
                found.append((begin, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts(rnd):
    for letters in ("a", "ab", "abc", "abcdefgh"):
        for size in (1, 11, 12, 40, 90):
            words = rnd.choices(letters, k=size)
            yield words
            start, period = rnd.randrange(size), rnd.randint(1, max(1, size // 3))
            yield [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]


@pytest.mark.parametrize("append", [1, 7, 1 << 20])
def test_runs_are_those_of_a_plain_search(append):
    catchers = periodic.SquareCatchers(200)
    rnd = random.Random(3)
    words = [w for text in _texts(rnd) for w in text][:700]
    numbers = np.array([ord(w) for w in words])
    for i in range(0, len(words), append):
        catchers.append(numbers[i: i + append])
    got = [run for run in zip(*(c.tolist() for c in catchers.finish())) if run[1] >= 4]
    assert [run for run in got if run[2] <= 200] == [run for run in _runs(words, 4) if run[2] <= 200]


def test_documents_with_odd_rows(spark):
    rnd = random.Random(4)
    texts = [" ".join(t) for t in _texts(rnd)] + [None, "", " \n\t", "x\x00y " * 13, "é É " * 6, "long " * 30_000]
    rows = [(i, t, "runs", "other") for i, t in enumerate(texts)] + [(0, texts[0], "runs", "other"), (None, "a " * 12, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id string").repartition(3)
    got = periodic.periodic_runs(docs)
    assert got.columns == ["doc_id", "runs", "collapsed"]
    digests = {r.doc_id: r for r in periodic.run_digest(got).collect()}
    assert got.count() == len(rows)
    for row in got.collect():
        words = "a " * 12 if row.doc_id is None else texts[row.doc_id] or ""
        words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, 30_000, 1)] and row.collapsed == "long"
            continue
        runs = _runs(words, 12)
        gone = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        digest = digests[row.doc_id]
        assert digest.n_runs == len(runs)
        assert (digest.start, digest.length, digest.period) == (best or (None, None, None))
        assert digest.exponent_milli == (best and 1000 * best[1] // best[2])
        listed = "".join(f"{b},{n},{p}\n" for b, n, p in runs)
        assert digest.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()


def test_empty_table(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
