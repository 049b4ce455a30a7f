"""Streaming forms of the shop's jobs, run over stored feeds until their end.

Each ``*_job`` function builds a streaming DataFrame plan from a streaming input; the
``(spark, base_dir)`` functions read a stored feed as a stream, run the job with a
checkpoint and a batch-idempotent sink below the session's checkpoint folder, close
all windows at the end of the input and return the sink table's final content.

Delays: the jobs' own defaults are the production settings (200 ms disorder for
behaviour and marketing feeds, 2 s for sensors, 1 s disorder plus 5 s lateness for
the access log). Replays of a stored feed use :data:`REPLAY_DELAY_MS`, longer than the
largest lag in the feed, so that no row is refused and the stream's final result can
be compared with the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.hashing import bitmap_distinct_parts, offset_hash
from eventide.operators.keyed import key_by, tasks_for
from eventide.operators.windows import counts_from_ranges, floor_div
from eventide.operators.ranking import top_n
from eventide.operators.text import tokenize
from eventide.plans import pages
from eventide.plans.items import page_views
from eventide.session import scratch_path
from eventide.sources.parsing import decode_value, event_seconds, has_event_time, parse_access_log, parse_sensor_messages
from eventide.streaming.changelog import apply_changelog, diff_changelog
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.keyed import KeyedProcessor, keyed_process
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.panes import pane_counts_job, pane_window_writer
from eventide.streaming.landing import arrival_bounds, land_chunks
from eventide.streaming.rankings import Ranking, close_windows, final_ranking, prepare, ranking_writer
from eventide.streaming.runner import (
    append_end_marker,
    batch_writer,
    computed_once,
    ensure_table,
    feed_stream,
    read_batches,
    run_available,
    state_partitions_for,
    until_end,
)

REPLAY_DELAY_MS = 3 * 86_400_000
HOUR_MS = 3_600_000
BEHAVIOR_DELAY_MS = 200
SENSOR_DELAY_MS = 2_000
LOG_DISORDER_MS = 1_000
LOG_LATENESS_MS = 5_000
ITEM_WINDOW_MS = 3_600_000
ITEM_SLIDE_MS = 300_000
MARKETING_WINDOW_MS = 3_600_000
MARKETING_SLIDE_MS = 5_000


def _delay(ms: int) -> str:
    return f"{ms} milliseconds"


def _end_ms(window_col: str = "window") -> F.Column:
    return F.unix_millis(F.col(f"{window_col}.end"))


# ---------------------------------------------------------------------------
# Job plans over streaming inputs


def timed_rows(behavior: DataFrame, *filled: str, views: bool = True) -> DataFrame:
    """Behaviour rows (page views by default) that have an event time, now also as the timestamp
    ``ts``, and no null in the ``filled`` columns."""
    kept = has_event_time(F.col("ts_s"))
    if views:
        kept = kept & (F.col("behavior") == F.lit("pv"))
    for column in filled:
        kept = kept & F.col(column).isNotNull()
    return behavior.where(kept).withColumn("ts", F.timestamp_seconds("ts_s"))


def rank_items_batch(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` per window of one micro-batch of closed (or updated) window counts."""
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def hourly_views_job(views: DataFrame, delay_ms: int = BEHAVIOR_DELAY_MS) -> DataFrame:
    """Views per hour, from rows with an event time ``ts``."""
    counts = views.withWatermark("ts", _delay(delay_ms)).groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("pv"))
    return counts.select(_end_ms().alias("window_end"), "pv")


def hourly_visitors_job(views: DataFrame, delay_ms: int = BEHAVIOR_DELAY_MS) -> DataFrame:
    """Exact distinct visitors per hour as two chained aggregations: first one row per
    (hour, visitor), then a count per hour, each emitted when the hour closes."""
    per_user = views.withWatermark("ts", _delay(delay_ms)).groupBy(F.window("ts", "1 hour").alias("window"), "user_id").count()
    per_hour = per_user.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
    return per_hour.select(_end_ms().alias("window_end"), "uv")


def sensor_stats_job(readings: DataFrame, delay_ms: int = SENSOR_DELAY_MS) -> DataFrame:
    stats = readings.withWatermark("ts", _delay(delay_ms)).groupBy(
        "id", F.window("ts", "10 seconds")
    ).agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))
    return stats.select("id", "cnt", "avg_temp", _end_ms().alias("window_end"))


def word_counts_job(lines: DataFrame) -> DataFrame:
    """Running count per word, emitted in update mode after every micro-batch."""
    return tokenize(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def visitor_bitmaps_job(behavior: DataFrame, delay_ms: int = BEHAVIOR_DELAY_MS) -> DataFrame:
    """Per hour and bitmap bucket, the set bits of the visitors' 29-bit hash offsets.

    State is one 4 KiB bitmap per (hour, bucket) however many visitors arrive. Views are dealt to the state
    partitions before they become bitmaps, so that few bytes are shuffled and sorted.
    """
    views = timed_rows(behavior, "user_id")
    bucket, position = bitmap_distinct_parts(offset_hash(F.col("user_id")))
    keyed = views.withWatermark("ts", _delay(delay_ms)).select(
        F.window("ts", "1 hour").alias("window"), bucket.alias("bucket"), position.alias("position")
    )
    bits = key_by(keyed, ["window", "bucket"]).groupBy("window", "bucket").agg(
        F.bitmap_construct_agg("position").alias("bitmap")
    )
    return bits.select(
        _end_ms().alias("window_end"), "bucket", F.bitmap_count("bitmap").alias("bits")
    )


# ---------------------------------------------------------------------------
# Runs over stored feeds


def _run_to_end(spark, stream, checkpoint, sink, control_dir, mode="append"):
    run_available(stream, checkpoint, sink, mode)
    append_end_marker(spark, control_dir)
    run_available(stream, checkpoint, sink, mode)


def _item_panes_run(spark, stream, root, delay_ms, n):
    """Pane state for item views, ranked per closing window in the sink."""
    control, panes_out, progress_out = f"{root}/control", f"{root}/panes", f"{root}/progress"
    out = f"{root}/out"
    views = until_end(timed_rows(stream, "item_id"), control)
    job = pane_counts_job(views, ["item_id"], "ts", ITEM_SLIDE_MS, delay_ms, many_keys=True)
    ensure_table(spark, progress_out, "high_water bigint")
    ensure_table(spark, out, "window_end bigint, rank bigint, item_id bigint, cnt bigint")
    sink = pane_window_writer(
        panes_out, progress_out, out, ["item_id"], ITEM_WINDOW_MS, ITEM_SLIDE_MS,
        "item_id bigint, pane_end bigint, cnt bigint, batch_id int, hour bigint",
        exclude=F.col("item_id").isNull(),
        transform=lambda windows: rank_items_batch(windows, n), many_keys=True,
    )
    return job, sink, control, out


def _close_item_panes(spark, job, checkpoint, sink, control, delay_ms, state_partitions):
    append_end_marker(spark, control)
    append_end_marker(spark, control, (delay_ms + ITEM_WINDOW_MS + ITEM_SLIDE_MS) // 1000 + 1)
    run_available(job, checkpoint, sink, state_partitions=state_partitions)


def top_items_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS, n: int = 5
) -> DataFrame:
    """The top-item job as a stream: each window's top five appended once it closes.

    The stream keeps one view count per (item, five-minute pane) in state instead of
    twelve overlapping windows; the sink assembles the windows that close in a batch
    from the pane table and ranks them (:mod:`eventide.streaming.panes`)."""
    root = scratch_path(spark, "top_items_stream")
    stream = feed_stream(spark, base_dir, "user_behavior")
    job, sink, control, out = _item_panes_run(spark, stream, root, delay_ms, n)
    checkpoint = f"{root}/checkpoint"
    parts = state_partitions_for(spark, read_table(spark, base_dir, "user_behavior"))
    run_available(job, checkpoint, sink, state_partitions=parts)
    _close_item_panes(spark, job, checkpoint, sink, control, delay_ms, parts)
    return read_batches(spark, out).select("window_end", "rank", "item_id", "cnt")


def page_views_hourly_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """Hourly page views as a stream, each hour appended once when it closes."""
    root = scratch_path(spark, "page_views_hourly_stream")
    control, out = f"{root}/control", f"{root}/out"
    stream = until_end(timed_rows(feed_stream(spark, base_dir, "user_behavior")), control)
    job = hourly_views_job(stream, delay_ms)
    ensure_table(spark, out, "window_end bigint, pv bigint")
    _run_to_end(spark, job, f"{root}/checkpoint", batch_writer(out), control)
    return read_batches(spark, out).select("window_end", "pv")


def unique_visitors_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """Exact hourly unique visitors as a stream, each hour appended once it closes."""
    root = scratch_path(spark, "unique_visitors_stream")
    control, out = f"{root}/control", f"{root}/out"
    stream = until_end(timed_rows(feed_stream(spark, base_dir, "user_behavior"), "user_id"), control)
    job = hourly_visitors_job(stream, delay_ms)
    ensure_table(spark, out, "window_end bigint, uv bigint")
    _run_to_end(spark, job, f"{root}/checkpoint", batch_writer(out), control)
    return read_batches(spark, out).select("window_end", "uv")


def marketing_by_channel_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """Marketing counts per channel and behaviour in one-hour windows sliding by five
    seconds, each window appended once when it closes.

    The stream keeps five-second panes, not 720 overlapping windows per event; closed
    panes are assembled into windows by the sink (:mod:`eventide.streaming.panes`)."""
    root = scratch_path(spark, "marketing_by_channel_stream")
    control = f"{root}/control"
    panes_out, progress_out, out = f"{root}/panes", f"{root}/progress", f"{root}/out"
    stream = feed_stream(spark, base_dir, "marketing_events")
    kept = stream.where(
        F.col("behavior").isNotNull()
        & F.col("channel").isNotNull()
        & has_event_time(floor_div(F.col("ts_ms"), 1000))
        & (F.col("behavior") != F.lit("UNINSTALL"))
    ).withColumn("ts", F.timestamp_millis("ts_ms"))
    keys = ["channel", "behavior"]
    job = pane_counts_job(until_end(kept, control), keys, "ts", MARKETING_SLIDE_MS, delay_ms)
    ensure_table(spark, progress_out, "high_water bigint")
    ensure_table(spark, out, "channel string, behavior string, window_end bigint, cnt bigint")
    sink = pane_window_writer(
        panes_out, progress_out, out, keys, MARKETING_WINDOW_MS, MARKETING_SLIDE_MS,
        "channel string, behavior string, pane_end bigint, cnt bigint, batch_id int, hour bigint",
        exclude=F.col("channel").isNull(),
    )
    checkpoint = f"{root}/checkpoint"
    run_available(job, checkpoint, sink)
    append_end_marker(spark, control)
    append_end_marker(spark, control, (delay_ms + MARKETING_WINDOW_MS + MARKETING_SLIDE_MS) // 1000 + 1)
    run_available(job, checkpoint, sink)
    return read_batches(spark, out).select("channel", "behavior", "window_end", "cnt")


def sensor_stats_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """The sensor topic decoded, parsed and counted per ten-second window as a stream;
    invalid messages go to a rejects table."""
    root = scratch_path(spark, "sensor_stats_stream")
    control, out, rejects_out = f"{root}/control", f"{root}/out", f"{root}/rejects"
    readings, rejects = parse_sensor_messages(decode_value(feed_stream(spark, base_dir, "sensor_feed")))
    job = sensor_stats_job(until_end(readings.where("ts is not null"), control), delay_ms)
    ensure_table(spark, out, "id string, cnt bigint, avg_temp double, window_end bigint")
    ensure_table(spark, rejects_out, "partition int, offset bigint, value string")
    run_available(rejects.select("partition", "offset", "value"), f"{root}/rejects_checkpoint",
                  batch_writer(rejects_out))
    _run_to_end(spark, job, f"{root}/checkpoint", batch_writer(out), control)
    return read_batches(spark, out).select("id", "cnt", "avg_temp", "window_end")


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over text lines read as a stream; after every batch the updated
    counts are upserted into a keyed table whose latest rows are the result."""
    root = scratch_path(spark, "word_count_stream")
    out = f"{root}/out"
    stream = feed_stream(spark, base_dir, "text_lines")
    table = KeyedTable(spark, out, ["word"], "word string, cnt bigint")
    run_available(word_counts_job(stream), f"{root}/checkpoint", table.upsert, "update")
    return table.read()


def _touched_hours(batch: DataFrame, end_col: str = "window_end") -> list[int]:
    """The hours (window end // 1 h) a micro-batch touched: a handful of numbers."""
    hours = batch.select(floor_div(F.col(end_col), HOUR_MS).alias("h")).distinct()
    return [row.h for row in hours.collect()]


def _with_hour(df: DataFrame, end_col: str = "window_end") -> DataFrame:
    return df.withColumn("hour", floor_div(F.col(end_col), HOUR_MS))


def _hour_totals_writer(bits: KeyedTable, hours: KeyedTable):
    """Upsert bucket bit counts, then the touched hours' totals, per micro-batch.

    The bit counts are partitioned by hour, so a batch reads back only the hours it
    touched, not the whole table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        bits.upsert(_with_hour(batch), batch_id)
        latest = bits.read(batch_id + 1, only=_touched_hours(batch))
        hours.upsert(latest.groupBy("window_end").agg(F.sum("bits").cast("long").alias("uv")), batch_id)

    return computed_once(write)


def uv_count_upsert(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """Hash-bitmap visitors per hour kept in a keyed table, upserted after every batch."""
    root = scratch_path(spark, "uv_count_upsert")
    stream = feed_stream(spark, base_dir, "user_behavior")
    parts = state_partitions_for(spark, read_table(spark, base_dir, "user_behavior"))
    _run_uv_upsert(stream, root, delay_ms, parts)
    return _uv_hours(spark, root).read()


def _uv_hours(spark, root):
    return KeyedTable(spark, f"{root}/hours", ["window_end"], "window_end bigint, uv bigint")


def _run_uv_upsert(stream, root, delay_ms, state_partitions):
    job = visitor_bitmaps_job(stream, delay_ms)
    spark = stream.sparkSession
    bits = KeyedTable(spark, f"{root}/bits", ["hour", "window_end", "bucket"],
                      "hour bigint, window_end bigint, bucket bigint, bits bigint", partition_by="hour")
    writer = _hour_totals_writer(bits, _uv_hours(spark, root))
    return run_available(job, f"{root}/checkpoint", writer, "update", state_partitions=state_partitions)


def _rerank_writer(panes: KeyedTable, ranks: KeyedTable, changes_out: str, key: str, n: int):
    """Upsert pane counts, re-rank the windows this batch touched, and write the change rows
    between their previous and new rankings.

    Panes and rankings are partitioned by hour of their end; a batch reads back only the hours
    that its windows reach into."""
    per_window = ITEM_WINDOW_MS // ITEM_SLIDE_MS

    def write(batch: DataFrame, batch_id: int) -> None:
        panes.upsert(_with_hour(batch, "pane_end"), batch_id)
        hours = _touched_hours(batch, "pane_end")
        later = sorted({h + i for h in hours for i in (0, 1)})
        first = floor_div(F.col("pane_end"), ITEM_SLIDE_MS)
        touched = batch.select("pane_end").distinct().select(
            F.explode(F.sequence(first, first + per_window - 1)).alias("_k")).distinct()
        around = sorted({h + i for h in later for i in (-1, 0)})
        tasks = tasks_for(panes.stored(batch_id + 1, only=around))
        ranges = panes.read(batch_id + 1, only=around).select(
            key, first.alias("_a"), (first + per_window - 1).alias("_b"), F.col("cnt").alias("_n"))
        latest = counts_from_ranges(ranges, [key], tasks=tasks).join(F.broadcast(touched), "_k", "left_semi").select(
            (F.col("_k") * ITEM_SLIDE_MS).alias("window_end"), key, "cnt")
        ranked = top_n(latest, ["window_end"], [F.desc("cnt"), F.asc(key)], n).select(
            "window_end", "rank", key, "cnt"
        ).persist()
        old = ranks.read(batch_id, only=later).join(
            touched.select((F.col("_k") * ITEM_SLIDE_MS).alias("window_end")), "window_end", "left_semi"
        ).select(ranked.columns)
        diff_changelog(old, ranked).write.mode("overwrite").parquet(f"{changes_out}/batch_id={batch_id}")
        ranks.upsert(_with_hour(ranked), batch_id)
        ranked.unpersist()

    return computed_once(write)


LATE_VIEWS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
])


def _parsed_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = parse_access_log(lines)
    return rows.withColumn("event_ms", F.unix_millis("ts")), rejects


def page_ranking(disorder_ms: int = LOG_DISORDER_MS, lateness_ms: int = LOG_LATENESS_MS,
                 n: int = 5, early: bool = False) -> Ranking:
    """The ``n`` most requested page URLs in ten-minute windows sliding by five seconds."""
    return Ranking("url", "string", pages.WINDOW_MS, pages.SLIDE_MS, disorder_ms, lateness_ms,
                   _parsed_requests, pages.page_view_filter, n, early, LATE_VIEWS)


def item_ranking(disorder_ms: int = BEHAVIOR_DELAY_MS, n: int = 5) -> Ranking:
    """The ``n`` most viewed items in one-hour windows sliding by five minutes; every behaviour
    row moves the watermark, and a closed window takes no more views."""
    at = event_seconds(F.col("ts_s")) * 1000
    return Ranking("item_id", "bigint", ITEM_WINDOW_MS, ITEM_SLIDE_MS, disorder_ms, 0,
                   lambda rows: (rows.withColumn("event_ms", at), None), page_views, n)


def run_ranking(spark: SparkSession, base_dir: str, table: str, job: Ranking, batches: int = 3) -> str:
    """Run a ranking over a stored feed that arrives in ``batches`` parts, in ``line_no`` order,
    until its end. Returns the folder of the job's tables."""
    root = scratch_path(spark, f"{table}-ranking")
    landing = f"{root}/landing"
    prepare(spark, job, root)
    feed = read_table(spark, base_dir, table)
    for part in arrival_bounds(feed, "line_no", batches):
        land_chunks(feed, "line_no", [part], landing)
        run_available(read_table_stream(spark, landing, table), f"{root}/checkpoint", ranking_writer(job, root))
    if not job.early:
        close_windows(spark, job, root)
    return root


def top_pages_stream(spark: SparkSession, base_dir: str, lateness_ms: int = REPLAY_DELAY_MS) -> DataFrame:
    """Top pages as a stream in which no view is refused: every batch updates the counts of the
    windows it touches and ranks these anew."""
    job = page_ranking(lateness_ms=lateness_ms, early=True)
    return final_ranking(spark, job, run_ranking(spark, base_dir, "access_log", job))


def top_pages_stream_refusing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top pages as a stream at its production delays: a window is ranked when it closes, again
    when accepted late views change it, and views that come later still are set aside."""
    job = page_ranking()
    return final_ranking(spark, job, run_ranking(spark, base_dir, "access_log", job))


def page_views_late_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page views that :func:`top_pages_stream_refusing` sets aside as too late."""
    root = run_ranking(spark, base_dir, "access_log", page_ranking())
    return read_batches(spark, f"{root}/late").select(*LATE_VIEWS.fieldNames())


def top_items_stream_refusing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top items as a stream at its production delay of 200 ms: each window is ranked once, when
    it closes, and refuses views from then on."""
    job = item_ranking()
    return final_ranking(spark, job, run_ranking(spark, base_dir, "user_behavior", job))


def top_items_changelog_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS, n: int = 5
) -> DataFrame:
    """Top items as a stream of change rows: after every batch, retractions for rows
    that left a touched window's top five and additions for rows that entered. Returns
    the ranking left after applying every change.

    The stream keeps one count per item and five-minute pane. A pane stays open until the last
    window that holds it has passed the watermark."""
    root = scratch_path(spark, "top_items_changelog_stream")
    changes_out = f"{root}/changes"
    stream = feed_stream(spark, base_dir, "user_behavior")
    job = pane_counts_job(timed_rows(stream, "item_id"), ["item_id"], "ts", ITEM_SLIDE_MS,
                          delay_ms + ITEM_WINDOW_MS - ITEM_SLIDE_MS, many_keys=True)
    panes = KeyedTable(spark, f"{root}/panes", ["hour", "pane_end", "item_id"],
                       "hour bigint, pane_end bigint, item_id bigint, cnt bigint", partition_by="hour")
    ranks = KeyedTable(spark, f"{root}/ranks", ["hour", "window_end", "rank"],
                       "hour bigint, window_end bigint, rank bigint, item_id bigint, cnt bigint", partition_by="hour")
    ensure_table(spark, changes_out, "is_add boolean, window_end bigint, rank bigint, item_id bigint, cnt bigint")
    run_available(job, f"{root}/checkpoint", _rerank_writer(panes, ranks, changes_out, "item_id", n), "update",
                  state_partitions=state_partitions_for(spark, read_table(spark, base_dir, "user_behavior")))
    changes = read_batches(spark, changes_out).drop("batch_id")
    return apply_changelog(changes).select("window_end", "rank", "item_id", "cnt")


# ---------------------------------------------------------------------------
# Restarts from a checkpoint


def resume_top_items(
    spark: SparkSession,
    base_dir: str,
    delay_ms: int = REPLAY_DELAY_MS,
    chunks: int = 6,
    first_run_chunks: int = 3,
) -> DataFrame:
    """The streaming top-item job stopped after some batches and restarted on the same
    checkpoint: the feed lands in ``chunks`` parts in arrival order; the first run sees
    ``first_run_chunks`` of them, the restarted run the rest.
    The output equals one uninterrupted run: read progress and pane state come back from
    the checkpoint, the pane table and high-water mark from the sink folder, and every
    sink write is keyed by batch id."""
    root = scratch_path(spark, "resume_top_items")
    landing = f"{root}/landing"
    feed = read_table(spark, base_dir, "user_behavior")
    bounds = arrival_bounds(feed, "line_no", chunks)
    land_chunks(feed, "line_no", bounds[:first_run_chunks], landing)
    stream = read_table_stream(spark, landing, "user_behavior")
    job, sink, control, out = _item_panes_run(spark, stream, root, delay_ms, 5)
    checkpoint = f"{root}/checkpoint"
    parts = state_partitions_for(spark, feed)
    run_available(job, checkpoint, sink, state_partitions=parts)
    land_chunks(feed, "line_no", bounds[first_run_chunks:], landing)
    run_available(job, checkpoint, sink, state_partitions=parts)
    _close_item_panes(spark, job, checkpoint, sink, control, delay_ms, parts)
    return read_batches(spark, out).select("window_end", "rank", "item_id", "cnt")


def resume_uv_upsert(
    spark: SparkSession,
    base_dir: str,
    delay_ms: int = REPLAY_DELAY_MS,
    chunks: int = 6,
    first_run_chunks: int = 3,
) -> DataFrame:
    """The keyed hourly visitor-count job stopped and restarted on its checkpoint; the
    restarted run continues from the saved bitmaps and never re-counts a visitor."""
    root = scratch_path(spark, "resume_uv_upsert")
    landing = f"{root}/landing"
    feed = read_table(spark, base_dir, "user_behavior")
    bounds = arrival_bounds(feed, "line_no", chunks)
    land_chunks(feed, "line_no", bounds[:first_run_chunks], landing)
    stream = read_table_stream(spark, landing, "user_behavior")
    parts = state_partitions_for(spark, feed)
    _run_uv_upsert(stream, root, delay_ms, parts)
    land_chunks(feed, "line_no", bounds[first_run_chunks:], landing)
    _run_uv_upsert(stream, root, delay_ms, parts)
    return _uv_hours(spark, root).read()


# ---------------------------------------------------------------------------
# Count windows on a stream


class CountWindowAverages(KeyedProcessor):
    """Per sensor, the mean temperature of every block of ``size`` consecutive
    readings in arrival order, emitted as soon as the block is complete.

    State is the number of readings so far and the last ``size - 1`` temperatures, so
    it stays bounded however long the sensor reports."""

    def __init__(self, size: int = 10):
        self.size = size

    def process(self, key, rows, state):
        seen, buffer = state.value or (0, [])
        ordered = rows.sort_values(["timestamp", "partition", "offset"], kind="stable")
        out = []
        for temp, arrival in zip(ordered["temp"].tolist(), ordered["timestamp"].tolist()):
            seen += 1
            buffer.append(temp)
            if seen % self.size == 0:
                out.append({"id": key[0], "window_no": seen // self.size,
                            "avg_temp": sum(buffer) / len(buffer), "last_arrival": arrival})
                buffer = []
        state.value = (seen, buffer)
        return out


def sensor_count_tumbling_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor over every block of ten readings, computed on the
    sensor topic read as a stream with per-sensor keyed state; complete blocks are
    appended as they fill."""
    root = scratch_path(spark, "sensor_count_tumbling_stream")
    out = f"{root}/out"
    stream = feed_stream(spark, base_dir, "sensor_feed")
    readings, _ = parse_sensor_messages(decode_value(stream))
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("window_no", T.LongType()),
            T.StructField("avg_temp", T.DoubleType()),
            T.StructField("last_arrival", T.TimestampType()),
        ]
    )
    blocks = keyed_process(
        readings.select("id", "temp", "timestamp", "partition", "offset"),
        ["id"], CountWindowAverages(), schema, timeout="NoTimeout",
    )
    ensure_table(spark, out, schema)
    run_available(blocks, f"{root}/checkpoint", batch_writer(out))
    return read_batches(spark, out).select("id", "window_no", "avg_temp", "last_arrival")


# ---------------------------------------------------------------------------
# Session windows on a stream


def sessions_job(rows: DataFrame, delay_ms: int = BEHAVIOR_DELAY_MS, gap_s: int = 600) -> DataFrame:
    """Per user, event-time sessions closed by ``gap_s`` seconds without activity; each
    session is appended once the watermark passes its end (last event plus the gap)."""
    sessions = rows.withWatermark("ts", _delay(delay_ms)).groupBy(
        "user_id", F.session_window("ts", f"{gap_s} seconds").alias("session")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return sessions.select(
        "user_id",
        F.unix_millis(F.col("session.start")).alias("session_start"),
        F.unix_millis(F.col("session.end")).alias("session_end"),
        "cnt",
    )


def user_sessions_stream(
    spark: SparkSession, base_dir: str, delay_ms: int = REPLAY_DELAY_MS
) -> DataFrame:
    """User sessions as a stream emits them: session windows in append mode, closed at
    the end of the input by the end-of-input marker (whose own session never closes)."""
    root = scratch_path(spark, "user_sessions_stream")
    control, out = f"{root}/control", f"{root}/out"
    rows = timed_rows(feed_stream(spark, base_dir, "user_behavior"), "user_id", views=False)
    ensure_table(spark, out, "user_id bigint, session_start bigint, session_end bigint, cnt bigint")
    _run_to_end(spark, sessions_job(until_end(rows, control), delay_ms), f"{root}/checkpoint", batch_writer(out), control)
    return read_batches(spark, out).select("user_id", "session_start", "session_end", "cnt")
