"""Periodic runs: stretches of a text that repeat a group of words without a gap.

Repetitions are found while the words arrive, with catchers over completed blocks of 1, 2, 4, 8
... words. A square is a word group followed at once by its copy. One with a group of ``2**(k+1)
- 1`` words or more holds a completed block of ``2**k`` words in its first half, and the block's
copy follows at the group's length. So the catcher of each block watches a short range behind
it for that copy. Every copy opens a comparison, which first goes back to the earliest word from
which on both agree, and then advances with the words that are appended. What it covers when it
ends is the union of overlapping squares of one period: a run.

Blocks are compared by 64-bit numbers, each made from those of its two halves. All catchers of
one size work in a single array operation, over all texts of a batch. A number that occurs nowhere
else stands between two texts, so no square crosses it. Rows are independent of each other: the work
needs no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.words import slices, split_words

# Words that the catchers take at once.
APPEND = 1 << 20


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


class SquareCatchers:
    """Runs of a growing sequence of positive numbers, with periods up to ``max_period``."""

    def __init__(self, max_period: int):
        levels = max(1, (max_period + 1).bit_length() - 1)
        # names[k][i] stands for the 2**k numbers from position i on.
        self.names = [np.zeros(0, np.uint64) for _ in range(levels)]
        none = np.zeros(0, np.int64)
        # Comparisons that agree up to the last word: begin, period and next position.
        self.open = (none, none, none)
        self.done: list[tuple[np.ndarray, ...]] = []

    def append(self, numbers: np.ndarray) -> None:
        """Take the next numbers, let the catchers look for copies, advance all comparisons."""
        known = [len(names) for names in self.names]
        self.names[0] = np.concatenate((self.names[0], numbers.astype(np.uint64)))
        for k in range(1, len(self.names)):
            half, below = 1 << (k - 1), self.names[k - 1][known[k]:]
            if len(below) > half:
                self.names[k] = np.concatenate((self.names[k], _paired(below[:-half], below[half:])))
        caught = [self._catch(k, known[k]) for k in range(len(self.names))]
        at, period = (np.concatenate(c) for c in zip(*caught))
        begin = self._agree(at, period, back=True)
        fresh = np.unique(begin << 32 | period)
        begin, period, position = (
            np.concatenate(c) for c in zip(self.open, (fresh >> 32, fresh & 0xFFFFFFFF, fresh >> 32)))
        position = self._agree(position, period)
        ended = position + period < len(self.names[0])
        self._settle(begin[ended], period[ended], position[ended])
        self.open = (begin[~ended], period[~ended], position[~ended])

    def _catch(self, k: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks of ``2**k`` numbers and the distance of a copy that has just been completed."""
        names, block, near = self.names[k], 1 << k, (2 << k) - 1
        count = 2 << k  # distances near ... near + count - 1
        low = max(0, known - near - count + 1) // block * block
        high = len(names) - near
        if high <= low:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Zeros stand for copies that are not complete yet.
        behind = np.concatenate((names[low + near:], np.zeros(count, np.uint64)))
        same = sliding_window_view(behind, count)[: high - low: block] == names[low:high:block, None]
        first = same.copy()
        # Neighbouring blocks with copies at one distance belong to one comparison.
        first[1:] &= ~same[:-1]
        row, distance = np.nonzero(first)
        at, period = low + row * block, near + distance
        return at, period

    def _agree(self, at: np.ndarray, period: np.ndarray, back: bool = False) -> np.ndarray:
        """How far from ``at`` each number equals the one ``period`` later."""
        at = at.copy()
        moving = np.arange(len(at))
        top = len(self.names) - 1
        k = top
        while k >= 0:
            names, step = self.names[k], 1 << k
            start = at[moving] - step if back else at[moving]
            fits = (start >= 0) & (start + period[moving] < len(names))
            there, start = moving[fits], start[fits]
            go = there[names[start] == names[start + period[there]]]
            at[go] += -step if back else step
            if k == top and len(go):
                moving = go  # the largest step may be taken again
                continue
            moving = np.arange(len(at)) if k == top else moving
            k -= 1
        return at

    def _settle(self, begin: np.ndarray, period: np.ndarray, position: np.ndarray) -> None:
        square = position - begin >= period
        self.done.append((begin[square], (position + period - begin)[square], period[square]))

    def finish(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, length and smallest period of every run, by begin and period."""
        self._settle(*self.open)
        begin, length, period = (np.concatenate(c) for c in zip(*self.done))
        order = np.lexsort((period, length, begin))
        begin, length, period = begin[order], length[order], period[order]
        # A run also agrees with itself at multiples of its period.
        least = np.ones(len(begin), bool)
        least[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
        begin, length, period = begin[least], length[least], period[least]
        order = np.lexsort((period, begin))
        return begin[order], length[order], period[order]


def _runs(texts: pa.Array, min_length: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every row."""
    words = split_words(texts)
    coded = words.text.dictionary_encode()
    # Words are numbered from 1; one more number, used once, ends each text.
    numbers = np.asarray(coded.indices).astype(np.int64) + 1
    ends = words.bounds[1:]
    sequence = np.insert(numbers, ends, len(coded.dictionary) + 1 + np.arange(len(ends)))
    catchers = SquareCatchers(int(np.diff(words.bounds).max(initial=0)) // 2)
    for i in range(0, len(sequence), APPEND):
        catchers.append(sequence[i: i + APPEND])
    begin, length, period = catchers.finish()
    long = length >= min_length
    begin, length, period = begin[long], length[long], period[long]
    row = np.searchsorted(ends + np.arange(len(ends)), begin)
    begin = begin - row  # position among the words alone
    cover = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(cover, begin + period, 1)
    np.add.at(cover, begin + length, -1)
    kept = np.cumsum(cover[:-1]) == 0
    listed = pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in (begin - words.bounds[row], length, period)], ["start", "length", "period"])
    per_row = np.searchsorted(row, np.arange(len(ends) + 1)).astype(np.int32)
    left = np.concatenate(([0], np.cumsum(kept)))[words.bounds].astype(np.int32)
    texts = pa.ListArray.from_arrays(pa.array(left), words.text.filter(pa.array(kept)))
    return pa.ListArray.from_arrays(pa.array(per_row), listed), pc.binary_join(texts, " ")


RUNS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())]))


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs`` and the ``collapsed`` text.

    A run is a stretch of ``min_length`` words or more that holds its smallest ``period`` at least
    twice and that neither neighbouring word extends. Words are split at ASCII white space and numbered
    from 0; runs are listed by start, then period. The collapsed text has one space between words and
    keeps only the first period of every run. A null or blank text has no runs and collapses
    to an empty one. Repeated rows are treated alike; other columns are not returned."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    arrow = to_arrow_schema(schema)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, collapsed = _runs(part["text"], min_length)
                yield pa.RecordBatch.from_arrays([part["id"], runs.cast(arrow.field("runs").type), collapsed], schema=arrow)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(step, schema).withColumnRenamed("id", id_col)


def run_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one (ties: the first, then the smallest period) and hashes of
    the list of runs and of the collapsed text, from the result of :func:`periodic_runs`."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
