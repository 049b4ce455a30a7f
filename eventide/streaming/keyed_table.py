"""Keyed tables that a stream keeps current: upserts per micro-batch, with compaction.

Every batch writes the new rows of the keys it changed as one *run*, a folder named after the
batches it covers. The row of the latest batch counts. Runs are merged as in a log-structured table:
``fanout`` neighbouring runs of one size become one run of the next size, so a table of ``n`` batches has
at most ``fanout * log(n)`` runs, and a row is rewritten once per size.

A run counts once Spark has put its ``_SUCCESS`` file there, which is one atomic step also on object stores.
From then on it replaces the runs it covers. A reader lists the runs once, so it sees the table before or
after a merge, never half of it. An interrupted merge leaves a folder without that file; nobody reads it, and the
next merge of that size does its work. A repeated batch writes its own run again.

Replaced runs are deleted by the process that wrote them, one merge later, so that readers which have
listed them can finish. Runs of earlier processes stay on disk, but are no longer read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = re.compile(r"from=(\d+)-to=(\d+)")


class KeyedTable:
    """A table below ``path`` with one row per ``keys``. ``schema`` lists keys and values.

    With ``partition_by``, one of the keys, readers that filter by it open only those files. Rows for which
    the condition ``keep`` is no longer true are forgotten at the next merge."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str,
                 partition_by: str | None = None, fanout: int = 4):
        self.spark, self.path, self.keys, self.fanout = spark, path, keys, fanout
        self.schema = T.StructType.fromDDL(schema)
        self.values = [name for name in self.schema.fieldNames() if name not in keys]
        self.partition_by = partition_by
        self.keep: Column = F.lit(True)
        self._own: dict[tuple[int, int], str] = {}
        self._replaced: list[str] = []

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """First and last batch of each run that holds the table up to batch ``before - 1``."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        if not files.exists(folder):
            return []
        found = []
        for entry in files.listStatus(folder):
            name = RUN.fullmatch(entry.getPath().getName())
            if name and files.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
                found.append((int(name[1]), int(name[2])))
        # The widest runs first; those inside them have been merged.
        kept: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda run: run[0] - run[1]):
            if (before is None or last < before) and not any(a <= first and last <= b for a, b in kept):
                kept.append((first, last))
        return sorted(kept)

    def _folder(self, run: tuple[int, int]) -> str:
        return f"{self.path}/from={run[0]}-to={run[1]}"

    def _rows(self, runs: list[tuple[int, int]], only: list | None) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("_removed", T.BooleanType()), T.StructField("_batch", T.LongType())])
        parts = []
        for run in runs:
            # A run without rows may have no file.
            rows = self.spark.read.schema(schema).parquet(self._folder(run))
            parts.append(rows if only is None else rows.where(F.col(self.partition_by).isin(only)))
        rows = self.spark.createDataFrame([], schema)
        for part in parts:
            rows = rows.unionByName(part)
        return rows

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*self.values, "_removed", "_batch"), "_batch").alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_row.*")

    def stored(self, before: int | None = None, only: list | None = None) -> DataFrame:
        """Like :meth:`read`, but with the replaced rows and removals that are still stored: quick to count."""
        return self._rows(self.runs(before), only)

    def read(self, before: int | None = None, only: list | None = None) -> DataFrame:
        """The current rows, or those before a batch; ``only`` picks values of ``partition_by``."""
        rows = self._latest(self._rows(self.runs(before), only))
        return rows.where("not _removed").select(self.schema.fieldNames())

    def upsert(self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None) -> None:
        """Replace the rows of all keys in ``rows`` and drop the keys in ``removed``, as batch ``batch_id``.
        Rows with a true ``_removed``, a column that ``rows`` may have, also drop their keys."""
        gone = F.col("_removed") if "_removed" in rows.columns else F.lit(False)
        new = rows.select(*self.schema.fieldNames(), gone.alias("_removed"))
        if removed is not None:
            gone = removed.select(self.keys).withColumn("_removed", F.lit(True))
            new = new.unionByName(gone, allowMissingColumns=True)
        self.compact(batch_id)
        self._write(new.withColumn("_batch", F.lit(batch_id).cast("long")), (batch_id, batch_id))

    def compact(self, before: int) -> None:
        """Merge every full set of runs before a batch; that batch itself may still be repeated."""
        size = self.fanout
        while size <= before and before % size == 0:
            run = (before - size, before - 1)
            parts = [(a, b) for a, b in self.runs(before) if run[0] <= a and b <= run[1]]
            if len(parts) > 1:
                rows = self._latest(self._rows(parts, None)).where(self.keep)
                # Nothing older is left that a removal would have to hide.
                self._write(rows if run[0] else rows.where("not _removed"), run)
                self._discard()
                self._replaced = [self._own.pop(part) for part in parts if part in self._own]
            size *= self.fanout

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        if self.partition_by:
            # One file for a small partition, several for a large one.
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self._folder(run))
        self._own[run] = self._folder(run)

    def _discard(self) -> None:
        for folder in self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
