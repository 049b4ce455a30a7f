"""Dropping lines that many documents share, with an index of sorted runs.

The index is a log-structured set of *runs*: Parquet tables of line hashes, sorted by hash,
with the number of documents that hold the line. A new batch of documents adds one run on
level 0. When a level holds ``fanout`` runs they are merged into one run on the next level,
so an index of n batches has O(log n) runs and every hash is rewritten O(log n) times.
Documents are then cleaned by an anti-join of their lines with the merged runs.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case.
Keys are compared by two 64-bit hashes. A null or empty text is one empty line; lines with
an empty key are never dropped. Every row counts as a document, also a repeated one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import (
    SPACES,
    ascii_lower,
    carried,
    join_document,
    let,
    read_table,
    restored,
    stage,
    text_of,
)


def _line_hashes(text: Column) -> Column:
    """One (a, b) hash pair per line in order; null for a line with an empty key."""

    def pair(line: Column) -> Column:
        key = F.trim(line, F.lit(SPACES))
        return F.when(
            key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
        )

    return F.transform(F.split(ascii_lower(text), "\n", -1), pair)


def keyed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (``id``, ``mark``) the hashes of its lines, written once for both the
    index and the clean-up."""
    rows = carried(docs, id_col, text_col)
    return stage(rows.select("id", "mark", _line_hashes(text_of()).alias("lines")), "line-keys")


class LineIndex:
    """Levelled runs of line hashes. ``runs`` lists (level, table) and can be passed to a
    later ``LineIndex`` to go on with the same index."""

    def __init__(self, spark: SparkSession, fanout: int = 4,
                 runs: list[tuple[int, DataFrame]] | None = None):
        self.spark, self.fanout, self.runs = spark, fanout, list(runs or [])

    def add(self, keyed: DataFrame) -> None:
        """Add one batch of :func:`keyed_lines`: a run with the number of its documents
        that hold each line."""
        lines = keyed.select("id", F.explode(F.array_distinct("lines")).alias("line"))
        self._write(0, lines.where("line is not null").select("id", "line.a", "line.b")
                    .groupBy("a", "b").agg(F.count("*").alias("docs"), F.min("id").alias("first")))
        self._compact()

    def _write(self, level: int, lines: DataFrame) -> None:
        self.runs.append((level, stage(lines.sortWithinPartitions("a", "b"), f"lines-{level}")))

    def _compact(self) -> None:
        level = 0
        while len(full := [run for at, run in self.runs if at == level]) >= self.fanout:
            self.runs = [(at, run) for at, run in self.runs if at != level]
            level += 1
            self._write(level, _merged(full))

    def frequent(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with the smallest id of them."""
        return _merged([run for _, run in self.runs]).where(F.col("docs") >= min_docs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("a", "b").agg(
        F.sum("docs").alias("docs"), F.min("first").alias("first")
    )


def drop_lines(docs: DataFrame, keyed: DataFrame, lines: DataFrame, keep_first: bool = False,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the given ``lines`` (from :meth:`LineIndex.frequent`); ``keyed`` has
    the line hashes of ``docs``.

    All columns stay; ``text`` holds the remaining lines, and ``n_lines`` and ``n_dropped``
    are added (replacing columns of these names). With ``keep_first`` the document with the
    smallest id keeps its copies of a line, so that no text vanishes from the corpus.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = carried(docs, id_col, text_col)
    each = keyed.select("id", "mark", F.posexplode("lines").alias("at", "line"))
    each = each.select("id", "mark", "at", F.col("line.a").alias("a"), F.col("line.b").alias("b"))
    match = (each["a"] == lines["a"]) & (each["b"] == lines["b"])
    if keep_first:
        match = match & ~each["id"].eqNullSafe(lines["first"])
    kept = (
        each.join(lines, match, "left_anti")
        .groupBy("id", "mark").agg(F.sort_array(F.collect_set("at")).alias("kept"))
    )
    text = let(
        F.struct(F.split(text_of(), "\n", -1).alias("lines"), F.col("kept")),
        lambda row: F.struct(
            F.size(row["lines"]).cast("long").alias("n"),
            F.array_join(F.transform(row["kept"], lambda at: row["lines"][at]), "\n").alias("text"),
        ),
    )
    joined = join_document(rows, kept).withColumn(
        "kept", F.coalesce("kept", F.array().cast("array<int>"))
    ).select("id", "rest", F.size("kept").cast("long").alias("n_kept"), text.alias("new"))
    return restored(
        joined.select("id", "rest", "n_kept", F.col("new.n").alias("n"), F.col("new.text").alias("text")),
        docs, id_col, text_col, n_lines=F.col("n"), n_dropped=F.col("n") - F.col("n_kept"),
    )


def dedup_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4,
                keep_first: bool = False) -> DataFrame:
    """Index ``docs`` in ``batches`` parts, then drop the lines that at least ``min_docs``
    documents of the whole table hold."""
    index = LineIndex(docs.sparkSession, fanout=batches)
    keyed = keyed_lines(docs)
    for part in range(batches):
        index.add(keyed.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == part))
    return drop_lines(docs, keyed, index.frequent(min_docs), keep_first)


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and the
    SHA-256 of the text without those."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
