"""Phrases whose words stand together more often than their frequencies explain.

Phrase counts come from suffix trees that are cut at the longest phrase and built in parts:

1. Words are counted per language. A phrase is only as frequent as its rarest word, and also as its
   rarest pair of neighbours, so the pairs of frequent words are counted next.
2. The text is read again. Every position that begins a frequent pair is a suffix; it ends at the
   first infrequent pair, at a break or at the longest phrase.
3. Suffixes go to groups by their first word. Where more suffixes begin with a word than fit into
   the memory budget of a group, they go by their first two words, and by all their words where even
   these are too frequent. There are at most as many such words and pairs as groups.
4. Each group sorts its suffixes, which are the leaves of its subtree, and builds the subtree on its own. A node's
   count is the total of the leaves below it. Nodes that a split has spread over several groups are
   added up at the end.

Frequent words and pairs are looked up in bit tables of a fixed size. These may let more through than
they should, which costs time but changes no count. A word is represented by a 64-bit number that belongs
to it and its language alone; this is checked when words are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import read_table, stage
from eventide.llm.words import slices, split_words

SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Suffixes in the subtree of one group.
GROUP_BUDGET = 1_000_000
# Bits of the tables of frequent words and pairs (16 MB each).
SIEVE_BITS = 27
BLOCK = 32_768  # bits in one block of Spark's bitmap functions


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _numbers(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For every word its number among the distinct (language, word) pairs of the batch and its piece;
    for every distinct pair its word, its language's row, and its 64-bit number."""
    words = split_words(batch["text"], SPACES, BREAKS, lower=True)
    coded, langs = words.text.dictionary_encode(), batch["lang"].dictionary_encode()
    n_langs = max(1, len(langs.dictionary))
    both = np.asarray(coded.indices).astype(np.int64) * n_langs + np.asarray(langs.indices)[words.row]
    # Numbers in use, without sorting all words.
    used = np.zeros(max(1, len(coded.dictionary)) * n_langs, bool)
    used[both] = True
    distinct = np.flatnonzero(used)
    place = np.cumsum(used) - 1
    key = f"{seed:016x}"
    of_word = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), hash_key=key, categorize=False)
    of_lang = pd.util.hash_array(np.array(langs.dictionary.to_pylist(), object), hash_key=key, categorize=False)
    word, lang = distinct // n_langs, distinct % n_langs
    codes = _mix(of_word[word], of_lang[lang]) if len(distinct) else np.zeros(0, np.uint64)
    return place[both], words.piece, coded.dictionary.take(pa.array(word)), langs.dictionary.take(pa.array(lang)), codes


def _count_words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            ids, _, words, langs, codes = _numbers(part, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), langs, words, pa.array(np.bincount(ids, minlength=len(codes)))],
                ["code", "lang", "word", "n"])


def _passes(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes >> np.uint64(64 - SIEVE_BITS)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def _pairs(batch: pa.RecordBatch, seed: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of every word; code of every pair of neighbours, and whether it may be frequent."""
    ids, piece, _, _, codes = _numbers(batch, seed)
    word, frequent = codes[ids], _passes(table, codes)[ids]
    together = (piece[1:] == piece[:-1]) & frequent[1:] & frequent[:-1]
    return word, _mix(word[:-1], word[1:]), together


def _count_pairs(batches: Iterator[pa.RecordBatch], seed: int, words) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, pairs, together = _pairs(part, seed, words.value)
            codes, n = np.unique(pairs[together], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])


def _leaf_type(longest: int) -> np.dtype:
    """A suffix with its word codes, the length of its group's prefix and how often it occurs."""
    return np.dtype([("path", "<u8", (longest,)), ("depth", "<i8"), ("n", "<i8")])


def _suffixes(batches: Iterator[pa.RecordBatch], seed: int, longest: int, groups: int, words, pairs, wide
              ) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of each group, packed into one value."""
    wide_words, wide_pairs = wide.value
    for batch in batches:
        for part in slices(batch, "text"):
            word, pair, together = _pairs(part, seed, words.value)
            together &= _passes(pairs.value, pair)
            at = np.flatnonzero(together)
            # Column j holds the j-th word of each suffix, 0 behind its end.
            path = np.zeros((len(at), longest), np.uint64)
            path[:, 0], path[:, 1] = word[at], word[at + 1]
            alive = np.arange(len(at))
            for j in range(2, longest):
                alive = alive[at[alive] + j - 1 < len(together)]
                alive = alive[together[at[alive] + j - 1]]
                path[alive, j] = word[at[alive] + j]
            prefix, depth = path[:, 0].copy(), np.ones(len(path), np.int64)
            split = np.isin(prefix, wide_words)
            prefix[split], depth[split] = pair[at][split], 2
            split = np.isin(pair[at], wide_pairs)
            for j in range(2, longest):
                prefix[split] = _mix(prefix[split], path[split, j])
            depth[split] = longest
            group = (prefix % np.uint64(groups)).astype(np.int64)
            order, begins = _sorted(path, group)
            leaves = np.zeros(len(begins), _leaf_type(longest))
            first = order[begins]
            leaves["path"], leaves["depth"] = path[first], depth[first]
            leaves["n"] = np.diff(np.append(begins, len(order)))
            group = group[first]
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            packed = [part.tobytes() for part in np.split(leaves, cuts[1:])] if len(cuts) else []
            yield pa.RecordBatch.from_arrays([pa.array(group[cuts]), pa.array(packed, pa.binary())], ["group", "leaves"])


def _sorted(path: np.ndarray, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order of the paths, within their groups if given, and where a new one begins in it."""
    keys = [*path.T[::-1], *([] if group is None else [group])]
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def _merged(leaves: list[np.ndarray]) -> np.ndarray:
    """All leaves in order, equal ones added up."""
    every = np.concatenate(leaves)
    order, begins = _sorted(every["path"])
    merged = every[order[begins]]
    merged["n"] = np.add.reduceat(every["n"][order], begins)
    return merged


def _read_subtree(leaves: np.ndarray, longest: int, min_count: int) -> pa.RecordBatch:
    """Counts of the nodes of a subtree, each the total of its leaves.

    Nodes above their group's prefix are always passed on, as other groups hold more of them."""
    found = []
    path = leaves["path"]
    differs = path[1:] != path[:-1]
    for length in range(2, longest + 1):
        begins = np.flatnonzero(np.append(True, differs[:, :length].any(axis=1)))
        total = np.add.reduceat(leaves["n"], begins)
        keep = (path[begins, length - 1] != 0) & ((total >= min_count) | (leaves["depth"][begins] > length))
        cut = path[begins[keep]].astype(">u8")
        cut[:, length:] = 0
        found.append((np.full(len(cut), length, np.int32), [row.tobytes() for row in cut], total[keep]))
    lengths, paths, totals = zip(*found)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(lengths)), pa.array(sum(paths, []), pa.binary()), pa.array(np.concatenate(totals))],
        ["length", "path", "n"])


def _read_subtrees(batches: Iterator[pa.RecordBatch], longest: int, min_count: int, budget: int
                   ) -> Iterator[pa.RecordBatch]:
    """Build one group's subtree after the other; rows arrive sorted by group."""
    held: list[np.ndarray] = []
    size, current = 0, None
    for batch in batches:
        for group, packed in zip(batch["group"].to_pylist(), batch["leaves"]):
            if group != current and held:
                yield _read_subtree(_merged(held), longest, min_count)
                held, size = [], 0
            current = group
            held.append(np.frombuffer(packed.as_buffer(), _leaf_type(longest)))
            size += len(held[-1])
            if size > 2 * budget:
                held = [_merged(held)]
                size = len(held[0])
    if held:
        yield _read_subtree(_merged(held), longest, min_count)


def _sieve(spark: SparkSession, codes: DataFrame):
    """Broadcast bit table of the ``code`` values, of a fixed size whatever their number."""
    bit = F.shiftrightunsigned("code", 64 - SIEVE_BITS)
    blocks = codes.groupBy(F.floor(bit / BLOCK).alias("block")).agg(F.bitmap_construct_agg(bit % BLOCK).alias("bits"))
    table = np.zeros(1 << SIEVE_BITS >> 3, np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block * BLOCK // 8:][: BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(table)


def _word_counts(rows: DataFrame) -> tuple[DataFrame, int]:
    """Number of every (language, word) with its count, and the seed of these numbers."""
    for seed in range(1, 100):
        counted = rows.mapInArrow(lambda batches: _count_words(batches, seed), "code long, lang string, word string, n long")
        one = F.struct("lang", "word")
        words = stage(counted.groupBy("code").agg(
            F.sum("n").alias("n"), F.min(one).alias("of"), (F.min(one) != F.max(one)).alias("shared")), "word-counts")
        if words.where("shared").isEmpty():
            return words.select("code", "n", "of.lang", "of.word"), seed
    raise RuntimeError("no seed keeps the numbers of all words apart")


def phrase_counts(rows: DataFrame, min_count: int = 100, longest: int = 5, budget: int = GROUP_BUDGET
                  ) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of 2 to ``longest`` words with ``min_count`` or more
    occurrences, per language. ``rows`` have ``lang`` (not null) and ``text``.

    Phrases are listed as ``path``: the codes of their words, 8 bytes each, padded with zeros."""
    spark = rows.sparkSession
    words, seed = _word_counts(rows)
    frequent = _sieve(spark, words.where(F.col("n") >= min_count))
    pairs = stage(rows.mapInArrow(lambda batches: _count_pairs(batches, seed, frequent), "code long, n long")
                  .groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "pair-counts")
    frequent_pairs = _sieve(spark, pairs)
    suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    # Both lists have at most one entry for every `budget` words of text.
    wide = spark.sparkContext.broadcast(tuple(
        np.array([r.code for r in counts.where(F.col("n") > budget).select("code").toLocalIterator()], np.int64).view(np.uint64)
        for counts in (words, pairs)))
    groups = max(suffixes // budget + 1, spark.sparkContext.defaultParallelism)
    leaves = rows.mapInArrow(
        lambda batches: _suffixes(batches, seed, longest, groups, frequent, frequent_pairs, wide), "group long, leaves binary")
    nodes = leaves.repartition(groups, "group").sortWithinPartitions("group").mapInArrow(
        lambda batches: _read_subtrees(batches, longest, min_count, budget), "length int, path binary, n long")
    phrases = nodes.groupBy("length", "path").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    return words, stage(phrases, "phrase-counts")


def _part(path: str, begin: int | Column, length: int | Column, longest: int) -> Column:
    """``length`` words of a path from word ``begin`` (0 is the first), as a path."""
    begin, length = (F.lit(v) if isinstance(v, int) else v for v in (begin, length))
    return F.rpad(F.substring(F.col(path), begin * 8 + 1, length * 8), longest * 8, F.lit(b"\0"))


def _code_bytes() -> Column:
    return F.unhex(F.lpad(F.hex("code"), 16, "0"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 budget: int = GROUP_BUDGET, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than
    chance would have it.

    Texts are split at ``.,;:!?`` and line breaks; phrases do not cross these. For a phrase with ``a``
    occurrences, every cut into two parts with ``l`` and ``r`` occurrences gives ``1000 * a * n / (l * r)``,
    rounded down, where ``n`` counts the language's words. The weakest cut counts, the first one on
    ties. A phrase that only ever occurs inside a longer one is left out. Equal scores go to the
    more frequent phrase, then by the bytes of the phrase. Rows without text have no words, rows
    without a language form the language ``und``, and repeated rows count repeatedly."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, phrases = phrase_counts(rows, min_count, longest, budget)
    single = words.where(F.col("n") >= min_count).select(
        F.rpad(_code_bytes(), longest * 8, F.lit(b"\0")).alias("part"), F.col("n").alias("f"))
    counts = single.union(phrases.select("path", "a"))

    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = phrases.select("path", "length", "a", cut).select(
        "path", "length", "a", "k", _part("path", 0, F.col("k"), longest).alias("left"),
        _part("path", F.col("k"), F.col("length") - F.col("k"), longest).alias("right"))
    lefts = counts.withColumnsRenamed({"part": "left", "f": "l"})
    rights = counts.withColumnsRenamed({"part": "right", "f": "r"})
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    first = F.substring("path", 1, 8)
    langs = words.where(F.col("n") >= min_count).select("lang", _code_bytes().alias("first"))
    measured = (cuts.join(lefts, "left").join(rights, "right").withColumn("first", first)
                .join(langs, "first").join(F.broadcast(totals), "lang"))
    score = (_exact("a") * 1000 * _exact("total")).cast("decimal(38,0)")
    scored = measured.withColumn("product", (_exact("l") * _exact("r")).cast("decimal(38,0)")).withColumn("top", score)
    scored = scored.withColumn("score", F.expr("top div product"))
    weakest = scored.groupBy("lang", "path", "length", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(0), F.col("length") - size), lambda begin: _part("path", begin, size, longest)))))
    covered = phrases.where("length > 2").select(inner.alias("path"), "a").distinct()
    alone = weakest.join(covered, ["path", "a"], "left_anti").select("lang", "path", "length", "a", "n", "cut.*")

    order = [F.desc("score"), F.desc("a")]
    near = alone.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = near.select("*", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.substring(F.col("path"), i * 8 + 1, F.lit(8)))).alias("at", "first"))
    names = words.where(F.col("n") >= min_count).select("word", _code_bytes().alias("first"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = spelled.join(names, "first").groupBy("lang", "path", "a", "l", "r", "n", "score").agg(text.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
