"""Answers to every row of a stream, in arrival order and independent of its batches.

What these jobs return for a row depends on all rows before it. Each micro-batch runs the same
bucketed operators as the batch jobs, over its own rows and what its keys have carried over from
earlier batches: a count, a running value, the last few readings. The carried rows are kept
in keyed tables (:mod:`eventide.streaming.keyed_table`), read as they were before the batch, so that a
repeated batch and a restarted job give the same answers. A busy key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import watermark_before
from eventide.operators.prefix import line_bucket, running_agg
from eventide.operators.rolling import SEQ_BUCKET, rolling_halving_fold
from eventide.plans import replay, sensors, students, traffic
from eventide.session import scratch_path
from eventide.sources.parsing import decode_value, event_seconds, parse_sensor_messages
from eventide.sources.tables import read_table
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.landing import stream_in_parts
from eventide.streaming.rankings import high_water
from eventide.streaming.runner import computed_once, ensure_table, read_batches, run_available

# ---------------------------------------------------------------------------
# Running visitor count


def running_visitors_writer(spark: SparkSession, root: str, delay_ms: int = 200):
    """``foreachBatch`` function that writes a new count to ``root/out`` for every view whose visitor
    is new in its hour. Hours refuse views once they have closed, and their visitors are forgotten."""
    seen = KeyedTable(spark, f"{root}/seen", ["window_end", "offset"], "window_end bigint, offset bigint, line_no bigint",
                      partition_by="window_end")
    ensure_table(spark, f"{root}/progress", "max_ms bigint")
    ensure_table(spark, f"{root}/out", "window_end bigint, uv bigint, line_no bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = high_water(spark, root, batch_id - 1)
        rows = batch.withColumn("event_ms", event_seconds(F.col("ts_s")) * 1000)
        rows.agg(F.greatest(F.max("event_ms"), F.lit(before).cast("long")).alias("max_ms")).write.mode("overwrite").parquet(
            f"{root}/progress/batch_id={batch_id}")
        carried = F.lit(None if before is None else before - delay_ms).cast("long")
        known = watermark_before(rows, "line_no", "event_ms", delay_ms).withColumn("wm", F.greatest("wm", carried))
        views = traffic.visitor_offsets(known).where("wm is null or window_end - 1 > wm")
        firsts = views.groupBy("window_end", "offset").agg(F.min("line_no").alias("line_no")).persist()
        if before is not None:
            seen.keep = F.col("window_end") - 1 > before - delay_ms
        # A handful of hours, each with one partition of the table.
        hours = [r.window_end for r in firsts.select("window_end").distinct().collect()]
        old = seen.read(batch_id, only=hours)
        fresh = firsts.join(old, ["window_end", "offset"], "left_anti")
        counted = running_agg(fresh, ["window_end"], ["line_no"], F.lit(1).cast("long"), "sum", "new",
                              bucket=line_bucket("line_no", traffic.LINE_BUCKET))
        so_far = old.groupBy("window_end").agg(F.count("*").alias("before"))
        uv = F.col("new") + F.coalesce("before", F.lit(0))
        counted.join(so_far, "window_end", "left").select("window_end", uv.alias("uv"), "line_no").write.mode(
            "overwrite").parquet(f"{root}/out/batch_id={batch_id}")
        seen.upsert(fresh, batch_id)
        firsts.unpersist()

    return computed_once(write)


def unique_visitors_running_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = 200, parts: int = 3
) -> DataFrame:
    """A new hourly count for every visitor not yet seen in an hour, until that hour closes."""
    root = scratch_path(spark, "running-visitors")
    writer = running_visitors_writer(spark, root, delay_ms)
    stream_in_parts(read_table(spark, base_dir, "user_behavior"), "user_behavior", "line_no", root, parts,
                    lambda stream: run_available(stream, f"{root}/checkpoint", writer))
    return read_batches(spark, f"{root}/out").select("window_end", "uv", "line_no")


# ---------------------------------------------------------------------------
# Rolling aggregates

_ROLLING = ("classes int, first struct<seq: bigint, name: string>, oldest struct<age: int, tie: bigint>, "
            "youngest struct<age: int, tie: bigint>, age_sum bigint, grade double")


def rolling_writer(spark: SparkSession, root: str, bucket_width: int = SEQ_BUCKET):
    """``foreachBatch`` function that answers every student record with its class's running values."""
    classes = KeyedTable(spark, f"{root}/classes", ["classes"], _ROLLING)

    def write(batch: DataFrame, batch_id: int) -> None:
        aged = F.col("age").isNotNull()
        new = batch.select(
            "classes", (F.col("seq") * 2).alias("at"), F.struct("seq", "name").alias("first"),
            F.when(aged, F.struct("age", (-F.col("seq")).alias("tie"))).alias("oldest"),
            F.when(aged, F.struct("age", F.col("seq").alias("tie"))).alias("youngest"),
            F.col("age").cast("long").alias("age_sum"), "grade")
        # What a class has carried over stands in front of its first new record, as one more.
        start = new.groupBy("classes").agg((F.min("at") - 1).alias("at"))
        rows = new.unionByName(classes.read(batch_id).join(start, "classes"))
        order = {"keys": ["classes"], "order": ["at"], "bucket": line_bucket("at", 2 * bucket_width)}
        run = rows.select("classes", "at", "first", "oldest", "youngest", "age_sum")
        for column, func in (("first", "min"), ("oldest", "max"), ("youngest", "min"), ("age_sum", "sum")):
            run = running_agg(run, value=F.col(column), func=func, out=f"run_{column}", **order)
        grades = rolling_halving_fold(rows.select("classes", "at", "grade"), "classes", "at", "grade", "grade", 2 * bucket_width)
        answers = run.join(grades, ["classes", "at"]).where("at % 2 = 0").select(
            "classes", "at", "grade", *(F.col(f"run_{c}").alias(c) for c in ("first", "oldest", "youngest", "age_sum")))
        answers.write.mode("overwrite").parquet(f"{root}/out/batch_id={batch_id}")
        stored = spark.read.schema(answers.schema).parquet(f"{root}/out/batch_id={batch_id}")
        values = [c for c in stored.columns if c not in ("classes", "at")]
        last = stored.groupBy("classes").agg(F.max_by(F.struct(*values), "at").alias("last"))
        classes.upsert(last.select("classes", "last.*"), batch_id)

    return computed_once(write)


def rolling_aggregates_stream(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """Every student record with the running values of its class, from records that stream in."""
    root = scratch_path(spark, "rolling-aggregates")
    writer = rolling_writer(spark, root)
    ensure_table(spark, f"{root}/out", f"at bigint, {_ROLLING}")
    stream_in_parts(read_table(spark, base_dir, "students"), "students", "seq", root, parts,
                    lambda stream: run_available(stream, f"{root}/checkpoint", writer))
    return read_batches(spark, f"{root}/out").select(
        F.expr("at div 2").alias("seq"), "classes", F.col("first.name").alias("first_name"),
        F.col("oldest.age").alias("age_max"), F.col("youngest.age").alias("age_min"), "age_sum",
        (-F.col("oldest.tie")).alias("oldest_seq"), F.col("youngest.tie").alias("youngest_seq"), "grade")


# ---------------------------------------------------------------------------
# Sliding count windows


def sliding_counts_writer(spark: SparkSession, root: str):
    """``foreachBatch`` function for mean temperatures over a sensor's last ten readings at every fifth.

    A sensor's last readings are a ring: reading ``n`` replaces the one ten before it."""
    ring = KeyedTable(spark, f"{root}/ring", ["id", "slot"], "id string, slot bigint, n bigint, temp double")
    ensure_table(spark, f"{root}/out", "id string, n bigint, avg_temp double")

    def write(batch: DataFrame, batch_id: int) -> None:
        readings, rejects = parse_sensor_messages(decode_value(batch))
        rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        arrived = sensors.numbered(readings.withColumn("arrival_us", F.unix_micros("timestamp")))
        held = ring.read(batch_id).join(readings.select("id").distinct(), "id", "left_semi")
        counts = held.groupBy("id").agg(F.max("n").alias("before"))
        new = arrived.join(counts, "id", "left").select(
            "id", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"), "temp", "before")
        means = sensors.sliding_means(held.select("id", "n", "temp").unionByName(new.select("id", "n", "temp")))
        closed = F.col("n") > F.coalesce("before", F.lit(0))
        means.join(counts, "id", "left").where(closed).select("id", "n", "avg_temp").write.mode("overwrite").parquet(
            f"{root}/out/batch_id={batch_id}")
        slots = new.groupBy("id", (F.col("n") % sensors.COUNT_WINDOW).alias("slot")).agg(
            F.max("n").alias("n"), F.max_by("temp", "n").alias("temp"))
        ring.upsert(slots, batch_id)

    return computed_once(write)


def sensor_count_sliding_stream(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """Mean temperature over each sensor's last ten readings, at every fifth reading of the topic."""
    root = scratch_path(spark, "sliding-counts")
    writer = sliding_counts_writer(spark, root)
    feed = read_table(spark, base_dir, "sensor_feed").withColumn("arrival_us", F.unix_micros("timestamp"))
    stream_in_parts(feed, "sensor_feed", "arrival_us", root, parts,
                    lambda stream: run_available(stream, f"{root}/checkpoint", writer))
    return read_batches(spark, f"{root}/out").select("id", "n", "avg_temp")


# Reference SQL (DuckDB) for the jobs above.

UNIQUE_VISITORS_RUNNING_STREAM_SQL = f"""
WITH w AS ({replay.WATERMARK_REPLAY_SQL}),
v AS (
  SELECT (ts_s // 3600 + 1) * 3600000 AS window_end, {traffic.visitor_offset_sql('user_id')} AS o, min(line_no) AS line_no
  FROM user_behavior JOIN w USING (line_no)
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_s IS NOT NULL
    AND (wm IS NULL OR (ts_s // 3600 + 1) * 3600000 - 1 > wm)
  GROUP BY 1, 2
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY line_no) AS uv, line_no FROM v
"""

ROLLING_AGGREGATES_STREAM_SQL = f"""
SELECT seq, a.classes, a.name AS first_name, a.age AS age_max, b.age AS age_min, age_sum,
       d.src_seq AS oldest_seq, e.src_seq AS youngest_seq, f.grade
FROM ({students.ROLLING_MAX_SQL}) a JOIN ({students.ROLLING_MIN_SQL}) b USING (seq)
JOIN ({students.ROLLING_SUM_SQL}) c USING (seq) JOIN ({students.ROLLING_MAX_BY_SQL}) d USING (seq)
JOIN ({students.ROLLING_MIN_BY_SQL}) e USING (seq) JOIN ({students.ROLLING_REDUCE_SQL}) f USING (seq)
"""
