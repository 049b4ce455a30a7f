"""Removing long passages that occur twice anywhere in a corpus, with sparse suffix arrays.

Every byte covered by a ``length``-byte string that also starts elsewhere is removed. A full
suffix array has an entry per byte, several times the size of the text. Here only some suffixes
are entered, chosen by content: among the 96-byte grams of each ``length``-byte string, the one
with the smallest hash. Equal strings choose equal grams, so they meet in the index although
only about one suffix in fifty is in it. Neighbouring strings that choose the same gram form
one *segment* and one entry, ordered by the gram's hash and then the segment's.

The index is a logarithmic family of such arrays. A batch of documents adds a sorted array on
the lowest level, and two arrays of a level merge into one on the next, so an entry is rewritten
O(log n) times. A merge-scan over all levels brings entries with equal grams together:

- segments found twice are repeated as a whole;
- segments that only share their gram with others (where a copy ends or was edited) are
  compared string by string, one representative for each distinct segment.

No step gathers a passage's copies in one place: they are counted, and the counts joined back.
Texts are compared as UTF-8 bytes through 64-bit hashes of independent kinds; null is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import carried, discard, join_document, read_table, stage

LENGTH = 200
# Longer grams are shared less often by chance; shorter ones need fewer entries.
GRAM = 96
# Odd factors of the two rolling hashes.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Bytes hashed at once; pieces overlap, so that long texts need bounded memory.
PIECE = 1 << 20


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = {f: (_powers(f, PIECE + 4096), _powers(pow(f, -1, 1 << 64), PIECE + 4096)) for f in FACTORS}


def _rolling(data: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every ``width``-byte string in ``data``."""
    up, down = _TABLES[factor]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    found = (sums[width:] - sums[:-width]) * down[: len(sums) - width]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The text's entries: gram hash, segment hash, first string and number of strings."""
    step = PIECE - length
    for base in range(0, max(len(text) - length + 1, 0), step):
        piece = text[base : base + step + length - 1]
        if len(piece) < length:
            continue
        grams = _rolling(np.frombuffer(piece, np.uint8), GRAM, FACTORS[0])
        least = _sliding_min(grams, length - GRAM + 1)
        # A segment ends where the first smallest gram changes its place, so that no string
        # can occur twice inside one segment.
        moved = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
        starts = np.flatnonzero(np.concatenate(([True], moved)))
        counts = np.diff(np.append(starts, len(least)))
        view = memoryview(piece)
        whole = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a : a + n + length - 1]) for a, n in zip(starts.tolist(), counts.tolist())),
            np.uint64, len(starts),
        )
        yield least[starts].view(np.int64), whole.view(np.int64), starts + base, counts


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Row number and bytes of each text, without a copy of the column."""
    for i, text in enumerate(batch["text"].cast(pa.binary())):
        yield i, text.as_py() or b""


def _entries(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, parts = [], []
        for i, text in _texts(batch):
            for found in segments(text, length):
                docs.append(np.full(len(found[0]), i))
                parts.append(found)
        if parts:
            at = pa.array(np.concatenate(docs))
            gram, whole, start, count = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(whole), batch["id"].take(at), batch["mark"].take(at),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["gram", "whole", "id", "mark", "start", "count"],
            )


class SuffixIndex:
    """Sparse suffix arrays in levels. ``arrays`` lists (level, table) and can be passed to a
    later ``SuffixIndex`` to go on with the same index."""

    def __init__(self, length: int = LENGTH, arrays: list[tuple[int, DataFrame]] | None = None):
        self.length, self.arrays = length, list(arrays or [])
        self.written: list[DataFrame] = []  # tables of this object, for close()

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        self.written.append(stage(df, name))
        return self.written[-1]

    def close(self) -> None:
        """Delete the tables that this object wrote, when the index is not needed any more."""
        while self.written:
            discard(self.written.pop())

    def add(self, rows: DataFrame) -> None:
        """Enter a batch of documents (``id``, ``mark``, ``text``)."""
        length, kind = self.length, rows.schema["id"].dataType.simpleString()
        entries = rows.select("id", "mark", "text").mapInArrow(
            lambda batches: _entries(batches, length),
            f"gram long, whole long, id {kind}, mark long, start int, count int",
        )
        level, merged = 0, []
        # Equal levels merge; the merged array is written once, however many levels it climbs.
        while any(at == level for at, _ in self.arrays):
            merged.append(next(a for at, a in self.arrays if at == level))
            entries = entries.union(merged[-1])
            self.arrays = [(at, a) for at, a in self.arrays if at != level]
            level += 1
        ordered = entries.repartition("gram").sortWithinPartitions("gram", "whole")
        self.arrays.append((level, self._stage(ordered, f"suffixes-{level}")))
        for old in merged:
            if any(old is table for table in self.written):
                self.written = [table for table in self.written if table is not old]
                discard(old)

    def scan(self) -> tuple[DataFrame, DataFrame]:
        """Merge-scan all levels: the entries whose segment occurs twice or more, and one
        representative (``alone`` if it is the only one) of each segment that shares its gram
        with a different segment."""
        entries = reduce(DataFrame.union, [a for _, a in self.arrays])
        shared = entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
        near = entries.join(shared, "gram")
        place = F.struct("id", "mark", "start", "count")
        distinct = self._stage(near.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")), "segments")
        several = distinct.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
        twice = entries.join(distinct.where("n > 1").select("gram", "whole"), ["gram", "whole"])
        mixed = self._stage(distinct.join(several, "gram").select(
            "place.*", (F.col("n") == 1).alias("alone"), F.monotonically_increasing_id().alias("segment")), "mixed-segments")
        return twice.select("id", "mark", "start", "count"), mixed


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string in the listed segments, and the string's number if its
    segment is alone. A segment has at most ``length`` strings, so numbers do not clash."""
    for batch in batches:
        found: list[tuple[np.ndarray, ...]] = []
        for i, text in _texts(batch):
            data = np.frombuffer(text, np.uint8)
            for s in batch["listed"][i].as_py():
                piece = data[s["start"] : s["start"] + s["count"] + length - 1]
                a, b = (_rolling(piece, length, f).view(np.int64) for f in FACTORS)
                number = s["segment"] * length + np.arange(len(a)) if s["alone"] else np.full(len(a), -1)
                found.append((a, b.astype(np.int32), number))
                if len(found) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "string"])
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "string"])


def repeated(docs: DataFrame, length: int = LENGTH, batches: int = 2) -> DataFrame:
    """Per document (``id``, ``mark``) with repeated strings: the runs ``[start, start + count)``
    of their first bytes, as ``runs`` in order."""
    rows = docs.select("id", "mark", "text")
    kind = rows.schema["id"].dataType.simpleString()
    index = SuffixIndex(length)
    for part in range(batches):
        index.add(rows.where(F.pmod(F.xxhash64("id", "mark"), F.lit(batches)) == part))
    whole, mixed = index.scan()
    listed = mixed.groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "count", "alone", "segment")).alias("listed"))
    strings = index._stage(join_document(rows, listed, "inner").select("text", "listed").mapInArrow(
        lambda b: _strings(b, length), "a long, b int, string long"), "strings")
    # A string of a lone segment is repeated if another segment has it too.
    several = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    twice = strings.where("string >= 0").join(several, ["a", "b"]).select("string")
    offsets = twice.groupBy(F.floor(F.col("string") / length).alias("segment")).agg(
        F.sort_array(F.collect_list((F.col("string") % length).cast("int"))).alias("at"))
    edges = stage(offsets, "repeated-strings").join(mixed, "segment").select(
        "id", "mark", F.explode("at").alias("at"), "start").select(
        "id", "mark", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("count"))
    runs = stage(whole.union(edges).groupBy("id", "mark").agg(
        F.array_sort(F.collect_set(F.struct("start", "count"))).alias("runs")), "repeats")
    index.close()
    return runs


def cut(text: bytes, runs: list[dict], length: int) -> tuple[bytes, int]:
    """The text without the bytes of repeated strings, and the number of removed spans."""
    kept, end, spans = [], 0, 0
    for run in runs:
        if run["start"] > end or not spans:
            kept.append(text[end : run["start"]])
            spans += 1
        end = max(end, run["start"] + run["count"] + length - 1)
    return b"".join([*kept, text[end:]]), spans


def _removed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"n_bytes": [], "n_spans": [], "kept": []}
        for i, text in _texts(batch):
            kept, spans = cut(text, batch["runs"][i].as_py() or [], length)
            for column, value in zip(out.values(), (len(text), spans, kept)):
                column.append(value)
        yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, out.values())], ["id", *out])


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_bytes``, ``n_spans`` removed and the ``kept`` bytes (which may
    begin or end inside a character)."""
    rows = carried(docs, id_col, text_col).drop("rest")
    kind = rows.schema["id"].dataType.simpleString()
    return join_document(rows, repeated(rows, length)).select("id", "text", "runs").mapInArrow(
        lambda b: _removed(b, length), f"id {kind}, n_bytes long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left of it without passages that occur twice in the corpus."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
    )
