"""Near-duplicate documents by SimHash, with a generalised pigeonhole index.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the XXH64 hashes of
the document's word shingles. Two documents are linked if their fingerprints differ in at most
``distance`` bits, and groups are the connected components of the links.

Links are found by the generalised pigeonhole principle. The bits are dealt into partitions,
correlated bits into the same one. If partition i gets a threshold t_i, and the thresholds sum
to ``distance`` - partitions + 1, then two linked fingerprints differ in at most t_i bits of some
partition i. The number of partitions and the thresholds are chosen by dynamic programming over
the number of candidates that each choice would cause, estimated from counts of the partitions'
values over all fingerprints. Every fingerprint is then sent to the buckets of its partition
values (with every choice of t_i bits blanked), and fingerprints in a bucket are compared.

Equal fingerprints are merged before, so copies cost nothing. A bucket's comparisons stay in
its task and give at most one link per fingerprint and bucket, enough to connect the same
groups. Buckets above a fixed size are cut into blocks, and each pair of blocks is a task of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import carried, read_table, stage
from eventide.llm.components import components

BITS = 64
BLOCK = 2048
# Sending a fingerprint to a bucket costs about as much as this many comparisons.
SEND_COST = 300.0


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())),
        np.uint64, len(last),
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with the fingerprint as a signed ``fp``."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.withColumn("fp", hashed(F.col(text_col)))


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        octets = np.asarray(batch["fp"]).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS), "n": total.ravel()})


def bit_groups(fps: DataFrame, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of equal size, correlated bits together."""
    counts = fps.mapInArrow(_bit_counts, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(BITS * BITS)
    both[counts["pair"]] = counts["n"]
    both = both.reshape(BITS, BITS) / max(n, 1)
    rate = np.diag(both)
    spread = np.sqrt(np.maximum(np.outer(rate * (1 - rate), rate * (1 - rate)), 1e-12))
    tied = np.abs(both - np.outer(rate, rate)) / spread
    left, groups = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS * (part + 1)) // parts - (BITS * part) // parts:
            group.append(left.pop(int(np.argmax(tied[np.ix_(left, group)].mean(axis=1)))))
        groups.append(sorted(group))
    return groups


def _masks(group: list[int], blanks: int) -> list[int]:
    """The group's bits as masks, one for each choice of ``blanks`` bits left out."""
    full = sum(1 << b for b in group)
    return [full - sum(1 << b for b in out) for out in combinations(group, blanks)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up that sum to ``total``, one per partition, at the lowest cost."""
    best = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for so_far, (price, chosen) in best.items():
            for threshold, more in enumerate([0.0, *cost], start=-1):
                found = (price + more, [*chosen, threshold])
                key = so_far + threshold
                if key not in after or found < after[key]:
                    after[key] = found
        best = after
    return best[total]


def plan(fps: DataFrame, distance: int) -> list[int]:
    """The bucket masks for this set of fingerprints."""
    n = fps.count()
    choices = []
    for parts in range(2, distance + 2):
        groups = bit_groups(fps, n, parts)
        # Pairs that agree on a partition, counted over all fingerprints.
        equal = []
        for group in groups:
            value = F.col("fp").bitwiseAND(F.lit(_signed(_masks(group, 0)[0])))
            equal.append(fps.groupBy(value.alias("v")).agg(F.count("*").cast("double").alias("n"))
                         .agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0)
        costs = []
        for group, pairs in zip(groups, equal):
            width = len(group)
            chance = n * (n - 1) / 2 / 2.0**width
            costs.append([
                comb(width, t) * (n * SEND_COST + pairs + chance * (2.0**t - 1))
                for t in range(distance + 1)
            ])
        choices.append((*_allocate(costs, distance - parts + 1), groups))
    _, thresholds, groups = min(choices, key=lambda c: c[0])
    return [m for group, t in zip(groups, thresholds) if t >= 0 for m in _masks(group, t)]


def _forest(left: np.ndarray, right: np.ndarray | None, distance: int) -> Iterator[tuple[int, int]]:
    """Links between positions that connect all pairs within ``distance``: in one block, or
    between two."""
    both = left if right is None else np.concatenate((left, right))
    parent = list(range(len(both)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(left)):
        first = i + 1 if right is None else len(left)
        for j in (np.flatnonzero(np.bitwise_count(both[first:] ^ both[i]) <= distance) + first).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                yield i, j


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket; rows arrive sorted by bucket, block pair and side."""

    def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch | None:
        fps, nodes, sides = (np.concatenate([np.asarray(p[c]) for p in parts]) for c in ("fp", "node", "side"))
        fps, cut = fps.view(np.uint64), int(np.searchsorted(sides, 1))
        found = list(_forest(fps[:cut], fps[cut:] if cut < len(fps) else None, distance))
        if found:
            a, b = np.array(found).T
            return pa.RecordBatch.from_pydict({"a": nodes[a], "b": nodes[b]})
        return None

    names = ("mask", "value", "low", "high")
    held, key = [], None
    for batch in batches:
        keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in names], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if b == a:
                continue
            now = tuple(keys[a])
            if now != key and held:
                if (out := linked(held)) is not None:
                    yield out
                held = []
            key = now
            held.append(batch.slice(a, b - a))
    if held and (out := linked(held)) is not None:
        yield out


def links(fps: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` ids of distinct ``fp`` values that connect all
    pairs at most ``distance`` bits apart."""
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in plan(fps, distance)))
    keyed = fps.select("fp", "node", F.posexplode(masks).alias("mask", "bits")).select(
        "fp", "node", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("value"))
    shared = keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    # In a bucket of one block every fingerprint is sent once; otherwise once per other block.
    dealt = (
        keyed.join(shared, ["mask", "value"]).withColumn("blocks", blocks).withColumn("own", own)
        .select("fp", "node", "mask", "value", "own", F.explode(others).alias("other"))
        .select("fp", "node", "mask", "value", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    key = ["mask", "value", "low", "high"]
    return dealt.repartition(*key).sortWithinPartitions(*key, "side").mapInArrow(
        lambda batches: _compare(batches, distance), "a long, b long")


def _prints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``mark`` and ``fp`` of every row."""
    return stage(
        with_fingerprint(carried(docs, id_col, text_col).drop("rest"), shingle).select(
            F.col("id").cast("long").alias("id"), "mark", "fp"),
        "fingerprints",
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``id``, ``mark``, fingerprint ``fp`` and ``component``: the
    smallest id among all documents that links lead to. Ids are integers; a row without an
    id belongs to its fingerprint's group but never names one (null if nothing else does).
    Texts without words have fingerprint 0 and are linked like any other."""
    prints = _prints(docs, shingle, id_col, text_col)
    distinct = stage(prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = components(links(distinct, distance))
    groups = distinct.join(found, "node", "left").select(
        F.col("fp"), F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "fp", "left").select("id", "mark", "fp", "component")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or any if none
    has an id. Columns stay as they are. Groups depend on texts alone, so different texts stay
    even if they share an id or have none."""
    prints = _prints(docs, shingle)
    nodes = stage(prints.select("fp").distinct().withColumn("node", F.col("fp")), "distinct-fingerprints")
    groups = nodes.join(components(links(nodes, distance)), "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component"))
    rows = prints.groupBy("fp", "id", "mark").agg(F.count("*").alias("n")).join(groups, "fp")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "mark")).alias("first"))
    chosen = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark"))
    # Rows to drop, and chosen ones that occur several times.
    found = stage(rows.join(first, "component").select("id", "mark", "n", chosen.alias("chosen")).where(
        "n > 1 or not chosen"), "near-duplicate-rows")
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["mark"])
    single = docs.join(found, same, "left_anti")
    copied = found.where("chosen")
    if copied.isEmpty():
        return single
    return single.union(docs.join(copied, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
