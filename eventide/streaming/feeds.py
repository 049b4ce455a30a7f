"""The ranking of viewed items over two feeds that stream at different speeds.

The typed feed and the feed of comma-separated lines are merged into one stream. Event time is tracked for
each of them, and the slower one decides when a window closes and gets its ranking. Rows that are later
still count too: they rank their windows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import floor_div
from eventide.plans import items
from eventide.session import scratch_path
from eventide.sources.parsing import event_seconds, parse_behavior_lines
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.jobs import item_ranking
from eventide.streaming.landing import arrival_bounds, land_chunks
from eventide.streaming.rankings import DAY_MS, Ranking, final_ranking, prepare, rank_windows
from eventide.streaming.runner import computed_once, ensure_table, run_available

FEEDS = ("user_behavior", "behavior_csv")


def slowest(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The largest event time of the feed that is furthest behind; None until every feed has begun."""
    times = [r.max_ms for r in spark.read.parquet(f"{root}/feeds/batch_id={batch_id}").collect()]
    return min(times) if len(times) == len(FEEDS) else None


def merged_ranking_writer(spark: SparkSession, job: Ranking, root: str):
    """``foreachBatch`` function for batches with rows of both feeds, told apart by ``feed``."""
    ensure_table(spark, f"{root}/feeds", "feed string, max_ms bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ("feed", "item_id", "behavior", "ts_s")
        parsed, rejects = parse_behavior_lines(batch.where(F.col("feed") == FEEDS[1]).select("feed", "line_no", "line"))
        rejects.select("line_no", "line").write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        rows = batch.where(F.col("feed") == FEEDS[0]).select(*columns).unionByName(parsed.select(*columns)).withColumn(
            "event_ms", event_seconds(F.col("ts_s")) * 1000)
        before = spark.read.parquet(f"{root}/feeds/batch_id={batch_id - 1}")
        rows.select("feed", F.col("event_ms").alias("max_ms")).unionByName(before).where("max_ms is not null").groupBy("feed").agg(
            F.max("max_ms").alias("max_ms")).write.mode("overwrite").parquet(f"{root}/feeds/batch_id={batch_id}")

        pane = floor_div(F.col("event_ms"), job.slide_ms)
        ranges = job.select(rows).groupBy(job.key, (pane + 1).alias("_a"), (pane + job.size_ms // job.slide_ms).alias("_b")).agg(
            F.count(F.lit(1)).alias("_n"))
        folder = f"{root}/ranges/batch_id={batch_id}"
        ranges.withColumn("day", floor_div(F.col("_b") * job.slide_ms, DAY_MS)).write.mode("overwrite").partitionBy("day").parquet(folder)

        closed, settled = (None if at is None else (at - job.disorder_ms + 1) // job.slide_ms
                           for at in (slowest(spark, root, batch_id), slowest(spark, root, batch_id - 1)))
        if closed is None:
            return
        spans = spark.read.schema(job.ranges_schema).parquet(folder).select("_a", "_b").distinct()
        oldest = spans.agg(F.min("_a")).first()[0]
        first = None if settled is None else min(settled + 1, settled + 1 if oldest is None else oldest)
        touched = spans.select(F.explode(F.sequence("_a", "_b")).alias("_k")).distinct()
        rank_windows(spark, job, root, batch_id, first, closed, settled, touched)

    return computed_once(write)


def close_merged(spark: SparkSession, job: Ranking, root: str) -> None:
    """Rank the windows that are still open when both feeds have ended, as one more batch."""
    last = spark.read.parquet(f"{root}/feeds").agg(F.max("batch_id")).first()[0]
    if last is not None and last >= 0:
        at = slowest(spark, root, last)
        rank_windows(spark, job, root, last + 1, None if at is None else (at - job.disorder_ms + 1) // job.slide_ms + 1, None)


def top_items_two_feeds_stream(spark: SparkSession, base_dir: str, schedule: tuple[str, ...] = (FEEDS[0], *FEEDS)) -> DataFrame:
    """The five most viewed items per sliding hour over both feeds together.

    ``schedule`` says whose next part arrives before each start of the stream; a feed has as
    many parts as it has entries, so that either can be held back."""
    root = scratch_path(spark, "merged-ranking")
    job = item_ranking()
    prepare(spark, job, root)
    writer = merged_ranking_writer(spark, job, root)
    feeds = {name: read_table(spark, base_dir, name) for name in FEEDS}
    parts = {name: iter(arrival_bounds(feed, "line_no", max(1, schedule.count(name)))) for name, feed in feeds.items()}
    for name, feed in feeds.items():
        feed.limit(0).write.parquet(f"{root}/landing/{name}")
    for arriving in schedule:
        land_chunks(feeds[arriving], "line_no", list(filter(None, [next(parts[arriving], None)])), f"{root}/landing/{arriving}")
        typed, lines = (read_table_stream(spark, f"{root}/landing/{name}", name).withColumn("feed", F.lit(name)) for name in FEEDS)
        run_available(typed.unionByName(lines, allowMissingColumns=True), f"{root}/checkpoint", writer)
    close_merged(spark, job, root)
    return final_ranking(spark, job, root)


# The same ranking over all rows of both feeds.
TOP_ITEMS_TWO_FEEDS_SQL = items.TOP_ITEMS_SQL.replace("FROM user_behavior", f"FROM ({items.BEHAVIOR_UNION_SQL})")
