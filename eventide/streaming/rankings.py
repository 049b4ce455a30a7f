"""Rankings per sliding window on a stream, with lateness decided row by row.

Spark's own watermark moves between micro-batches, so which late rows it refuses depends on
where the stream is cut. These jobs decide it once per row instead: the watermark in force is
the largest event time of all rows before it in arrival order, minus the allowed disorder.
The same decision feeds the counts and the late side output, so a row is in exactly one of them.

Every micro-batch is computed once and then

1. gives each row its watermark, carrying the largest event time over from the batch before,
2. stores the accepted rows as counted *ranges* of windows per key (a view lies in 12 or 120
   windows, but takes one range), and rows that every window refuses in the side output,
3. writes counts and ranking of each window that has closed since the last batch, or that has
   closed before and got late rows now.

Tables hold one folder per batch, and a repeated batch overwrites its own, so a restart from
the checkpoint neither loses nor doubles rows. :func:`close_windows` ranks what is still open
when the input ends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.keyed import tasks_for
from eventide.operators.lateness import min_accepted_end, watermark_before
from eventide.operators.ranking import top_n
from eventide.operators.windows import ceil_div, counts_from_ranges, floor_div
from eventide.streaming.runner import computed_once, ensure_table, latest_per_key, read_batches

DAY_MS = 86_400_000
ALL_WINDOWS = 1 << 62


@dataclass(frozen=True)
class Ranking:
    """What to rank: ``n`` values of ``key`` with the most rows per window.

    ``parse`` turns a micro-batch into rows with ``line_no`` and ``event_ms`` and the input rows
    that it rejects (or None); all parsed rows move the watermark. ``select`` keeps the rows to
    count. With ``early`` every window that a batch touches is ranked at once, closed or not.
    ``late`` lists the columns of the side output; without it refused rows are dropped."""

    key: str
    key_type: str
    size_ms: int
    slide_ms: int
    disorder_ms: int
    lateness_ms: int
    parse: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    select: Callable[[DataFrame], DataFrame]
    n: int = 5
    early: bool = False
    late: T.StructType | None = None

    @property
    def ranges_schema(self) -> str:
        return f"{self.key} {self.key_type}, _a bigint, _b bigint, _n bigint, batch_id int, day bigint"


def prepare(spark: SparkSession, job: Ranking, root: str) -> None:
    """Create the result tables, so that they can be read before the first batch."""
    ensure_table(spark, f"{root}/counts", f"window_end bigint, {job.key} {job.key_type}, cnt bigint")
    ensure_table(spark, f"{root}/ranks", f"window_end bigint, rank bigint, {job.key} {job.key_type}, cnt bigint")
    ensure_table(spark, f"{root}/progress", "max_ms bigint")
    if job.late:
        ensure_table(spark, f"{root}/late", job.late)


def high_water(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Largest event time up to and including a batch: one number from that batch's folder."""
    row = spark.read.schema("max_ms bigint").parquet(f"{root}/progress/batch_id={batch_id}").first()
    return row and row.max_ms


def rank_windows(spark: SparkSession, job: Ranking, root: str, batch_id: int, first: int | None, last: int | None,
          settled: int | None = None, touched: DataFrame | None = None) -> None:
    """Write counts and rankings of the windows numbered ``first`` to ``last`` (None: no bound)
    from the ranges of all batches so far. Windows up to number ``settled`` have a ranking
    already and get a new one only if they are among ``touched``."""
    ranges = spark.read.schema(job.ranges_schema).parquet(f"{root}/ranges").where(F.col("batch_id") <= batch_id)
    if first is not None:
        day = first * job.slide_ms // DAY_MS
        ranges = ranges.where((F.col("day") >= day) & (F.col("_b") >= first)).withColumn("_a", F.greatest("_a", F.lit(first)))
    if last is not None:
        ranges = ranges.where(F.col("_a") <= last).withColumn("_b", F.least("_b", F.lit(last)))
    counts = counts_from_ranges(ranges.select(job.key, "_a", "_b", "_n"), [job.key], tasks=tasks_for(ranges))
    if settled is not None:
        again = touched.where(F.col("_k") <= settled).withColumn("_again", F.lit(True))
        counts = counts.join(again, "_k", "left").where((F.col("_k") > settled) | F.col("_again"))
    out = f"{root}/counts/batch_id={batch_id}"
    counts.select((F.col("_k") * job.slide_ms).alias("window_end"), job.key, "cnt").write.mode("overwrite").parquet(out)
    stored = spark.read.schema(f"window_end bigint, {job.key} {job.key_type}, cnt bigint").parquet(out)
    ranked = top_n(stored, ["window_end"], [F.desc("cnt"), F.asc(job.key)], job.n)
    ranked.select("window_end", "rank", job.key, "cnt").write.mode("overwrite").parquet(f"{root}/ranks/batch_id={batch_id}")


def ranking_writer(job: Ranking, root: str):
    """``foreachBatch`` function of a :class:`Ranking` with its tables below ``root``: ``counts``
    and ``ranks``, ``late`` (refused rows) and ``rejects`` (lines that do not parse)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = high_water(spark, root, batch_id - 1)
        rows, rejects = job.parse(batch)
        if rejects is not None:
            rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        newest = F.greatest(F.max("event_ms"), F.lit(before).cast("long"))
        rows.agg(newest.alias("max_ms")).write.mode("overwrite").parquet(f"{root}/progress/batch_id={batch_id}")
        now = high_water(spark, root, batch_id)

        known = F.greatest("wm", F.lit(None if before is None else before - job.disorder_ms).cast("long"))
        views = job.select(watermark_before(rows, "line_no", "event_ms", job.disorder_ms).withColumn("wm", known))
        pane = floor_div(F.col("event_ms"), job.slide_ms)
        open_from = ceil_div(min_accepted_end(F.col("wm"), job.lateness_ms), job.slide_ms)
        placed = views.withColumn("_a", F.greatest(pane + 1, open_from)).withColumn("_b", pane + job.size_ms // job.slide_ms)
        if job.late:
            placed.where("_a > _b").select(*job.late.fieldNames()).write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")
        ranges = placed.where("_a <= _b").groupBy(job.key, "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
        folder = f"{root}/ranges/batch_id={batch_id}"
        ranges.withColumn("day", floor_div(F.col("_b") * job.slide_ms, DAY_MS)).write.mode("overwrite").partitionBy("day").parquet(folder)
        if now is None:
            return

        # A window is closed once the watermark reaches its end - 1.
        closed = (now - job.disorder_ms + 1) // job.slide_ms
        settled = None if before is None else (before - job.disorder_ms + 1) // job.slide_ms
        late_windows = -(-job.lateness_ms // job.slide_ms)
        first = None if settled is None else settled + 1 - late_windows
        if job.early:
            closed, settled = None, ALL_WINDOWS
        spans = spark.read.schema(job.ranges_schema).parquet(folder).select("_a", "_b").distinct()
        touched = spans.select(F.explode(F.sequence("_a", "_b")).alias("_k")).distinct()
        rank_windows(spark, job, root, batch_id, first, closed, settled, touched)

    return computed_once(write)


def close_windows(spark: SparkSession, job: Ranking, root: str) -> None:
    """Rank the windows that are still open after the last batch. They are written as the next
    batch, which replaces them if the stream goes on."""
    batch_id = read_batches(spark, f"{root}/progress").agg(F.max("batch_id")).first()[0]
    newest = None if batch_id is None else high_water(spark, root, batch_id)
    if newest is not None:
        rank_windows(spark, job, root, batch_id + 1, (newest - job.disorder_ms + 1) // job.slide_ms + 1, None)


def final_ranking(spark: SparkSession, job: Ranking, root: str) -> DataFrame:
    """Each window's latest ranking."""
    return latest_per_key(read_batches(spark, f"{root}/ranks"), ["window_end", "rank"], [job.key, "cnt"])
