"""Jobs built from caller-supplied functions, one per extension point.

Each job plugs a small Python function into the matching operator of
:mod:`eventide.functions.user`, or is a stateful processor of Spark's, and runs over a
whole feed, so the extension points are exercised on real data at scale.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.user import (
    filter_rows,
    flat_map,
    fold_per_key,
    incremental_aggregate,
    key_by_function,
    map_values,
    window_apply,
    with_lifecycle,
)
from eventide.operators.windows import floor_div, tumbling_end
from eventide.plans.items import page_views
from eventide.session import scratch_path
from eventide.sources.parsing import parse_access_log
from eventide.sources.tables import read_table
from eventide.streaming.runner import (
    append_end_marker,
    batch_writer,
    ensure_table,
    feed_stream,
    read_batches,
    run_available,
    state_partitions_for,
    until_end,
)

HOUR_MS = 3_600_000


# Scalar map, predicate and key --------------------------------------------------------


def _line_length(value: str) -> int:
    return len(value)


def _has_text(value: str) -> bool:
    return value.strip() != ""


def _first_letter(value: str) -> str:
    return value.strip()[:1].lower()


def user_scalar_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines that are not blank, keyed by the lower-cased first character of their
    text, with the number of lines and characters per key: a user map (length), a user
    predicate (not blank) and a user key (first letter)."""
    lines = read_table(spark, base_dir, "text_lines")
    kept = filter_rows(lines, _has_text, "value")
    sized = kept.withColumn("chars", map_values(_line_length, T.LongType(), "value"))
    keyed = key_by_function(sized, _first_letter, T.StringType(), "value")
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("chars").cast("long").alias("chars")
    )


USER_SCALAR_FUNCTION_SQL = """
SELECT lower(left(trim(value, ' '), 1)) AS key, count(*)::BIGINT AS lines,
       sum(length(value))::BIGINT AS chars
FROM text_lines WHERE trim(value, ' ') <> '' GROUP BY 1
"""


# Flat map -----------------------------------------------------------------------------


def _words(rec: dict):
    for pos, word in enumerate(rec["value"].split()):
        yield {"line_no": rec["line_no"], "pos": pos, "word": word}


def user_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line turned into one row per whitespace-separated word by a user
    function (any run of whitespace separates, unlike the single-space tokens job)."""
    lines = read_table(spark, base_dir, "text_lines")
    return flat_map(lines, _words, "line_no bigint, pos bigint, word string")


# Ordered fold per key -----------------------------------------------------------------


def _halve_toward(state, rec):
    grade = rec["grade"]
    if grade is None or grade != grade:
        return state
    return grade if state is None else (state + grade) / 2


def _emit_grade(rec, state):
    return {"seq": rec["seq"], "classes": rec["classes"], "grade": state}


def user_fold_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class in arrival order, a user fold of grades (each new grade averaged with
    the previous result), emitting every step. The fold is treated as non-associative,
    so each class is folded in one ordered pass."""
    students = read_table(spark, base_dir, "students")
    return fold_per_key(
        students, "classes", ["seq"], _halve_toward, _emit_grade,
        "seq bigint, classes int, grade double",
    )


# Mergeable accumulator ----------------------------------------------------------------


def _acc_create():
    return [0, None]


def _acc_add(acc, rec):
    user = rec["user_id"]
    acc[0] += 1
    acc[1] = user if acc[1] is None or (user is not None and user < acc[1]) else acc[1]
    return acc


def _acc_merge(a, b):
    low = [u for u in (a[1], b[1]) if u is not None]
    return [a[0] + b[0], min(low) if low else None]


def _acc_result(acc):
    return {"events": acc[0], "first_user": acc[1]}


def user_incremental_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per channel and tumbling hour with a user accumulator that
    counts events and keeps the smallest user id; partial accumulators are merged
    before the shuffle."""
    events = read_table(spark, base_dir, "marketing_events").where(F.col("ts_ms").isNotNull())
    hourly = events.withColumn("window_end", tumbling_end(F.col("ts_ms"), HOUR_MS))
    result_type = T.StructType(
        [T.StructField("events", T.LongType()), T.StructField("first_user", T.LongType())]
    )
    out = incremental_aggregate(
        hourly, ["channel", "window_end"], _acc_create, _acc_add, _acc_merge, _acc_result,
        result_type, "acc",
    )
    return out.select("channel", "window_end", "acc.events", "acc.first_user")


USER_INCREMENTAL_AGGREGATE_SQL = """
SELECT channel, (ts_ms // 3600000 + 1) * 3600000 AS window_end, count(*)::BIGINT AS events,
       min(user_id) AS first_user
FROM marketing_events WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


# Window function ----------------------------------------------------------------------


def _item_view_record(rec: dict) -> dict:
    return {
        "item_id": rec["item_id"],
        "window_end": rec["window_end"],
        "cnt": rec["cnt"],
        "summary": f"item {rec['item_id']}: {rec['cnt']} views in "
        f"[{rec['window_start']}, {rec['window_end']})",
    }


def user_window_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and tumbling hour, a user window function turns the key, the window
    bounds and the pre-aggregated view count into an output record."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    counts = views.groupBy(
        "item_id", tumbling_end(F.col("event_ms"), HOUR_MS).alias("window_end")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.withColumn("window_start", F.col("window_end") - HOUR_MS)
    return window_apply(
        counts, _item_view_record, "item_id bigint, window_end bigint, cnt bigint, summary string"
    )


USER_WINDOW_FUNCTION_SQL = """
SELECT item_id, (ts_s // 3600 + 1) * 3600000 AS window_end, count(*)::BIGINT AS cnt,
       'item ' || item_id || ': ' || count(*) || ' views in [' || ((ts_s // 3600) * 3600000)
       || ', ' || ((ts_s // 3600 + 1) * 3600000) || ')' AS summary
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, ts_s // 3600
"""


# Keyed process with state and timers -------------------------------------------------


# Windows per key of the job below: with an hour's windows, a view lies in the windows of two keys.
WINDOWS_PER_KEY = 12


class TopItemsPerWindow(StatefulProcessor):
    """Counts the views of each item in a part of the items and reports the ``n`` largest counts
    of every window when the watermark passes the window's end.

    A key is a stretch of :data:`WINDOWS_PER_KEY` windows and a part. List state has one entry per
    micro-batch with its views and their panes (slide-long pieces of time), so a view is not stored once per
    window. The timer of the last window clears it."""

    def __init__(self, size_ms: int, slide_ms: int, n: int = 5):
        self.slide_ms, self.per_window, self.n = slide_ms, size_ms // slide_ms, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.views = handle.getListState("views", "panes binary, items binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        views = pd.concat(list(rows), ignore_index=True)
        closed = timerValues.getCurrentWatermarkInMs() // self.slide_ms
        windows = range(max(key[0] * WINDOWS_PER_KEY, closed + 1), (key[0] + 1) * WINDOWS_PER_KEY)
        for window in windows:
            self.handle.registerTimer(window * self.slide_ms)
        if windows:
            self.views.appendValue(tuple(views[name].to_numpy("int64").tobytes() for name in ("pane", "item_id")))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        window = end // self.slide_ms
        held = [np.empty(0, "int64")]
        for entry in self.views.get():
            panes, items = (np.frombuffer(column, "int64") for column in entry)
            held.append(items[(panes < window) & (panes >= window - self.per_window)])
        if (window + 1) % WINDOWS_PER_KEY == 0:
            self.views.clear()
        items, counts = np.unique(np.concatenate(held), return_counts=True)
        best = np.lexsort((items, -counts))[: self.n]
        yield pd.DataFrame({"window_end": end, "item_id": items[best], "cnt": counts[best]})

    def close(self) -> None:
        pass


def user_keyed_process(
    spark: SparkSession, base_dir: str, delay_ms: int = 3 * 86_400_000, n: int = 5
) -> DataFrame:
    """The top-item ranking computed by per-key user logic with list state and
    event-time timers, over the behaviour feed read as a stream.

    A window's items are dealt to as many keys as the job has state partitions. Each of them
    reports its own best items, and the sink ranks these."""
    from eventide.streaming.jobs import ITEM_SLIDE_MS, ITEM_WINDOW_MS, rank_items_batch, timed_rows

    root = scratch_path(spark, "user_keyed_process")
    control, out = f"{root}/control", f"{root}/out"
    views = until_end(timed_rows(feed_stream(spark, base_dir, "user_behavior"), "item_id"), control)
    parts = state_partitions_for(spark, read_table(spark, base_dir, "user_behavior"))
    pane = floor_div(F.col("ts_s") * 1000, ITEM_SLIDE_MS)
    stretches = F.sequence(floor_div(pane + 1, WINDOWS_PER_KEY), floor_div(pane + ITEM_WINDOW_MS // ITEM_SLIDE_MS, WINDOWS_PER_KEY))
    dealt = views.withWatermark("ts", f"{delay_ms} milliseconds").select(
        F.explode(stretches).alias("stretch"),
        F.pmod(F.xxhash64("item_id"), F.lit(parts or 1)).alias("part"),
        pane.alias("pane"),
        "item_id",
    )
    candidates = dealt.groupBy("stretch", "part").transformWithStateInPandas(
        TopItemsPerWindow(ITEM_WINDOW_MS, ITEM_SLIDE_MS, n), "window_end long, item_id long, cnt long", "append", "eventTime")
    ensure_table(spark, out, "window_end bigint, rank bigint, item_id bigint, cnt bigint")
    sink = batch_writer(out, lambda batch, _: rank_items_batch(batch, n))
    checkpoint = f"{root}/checkpoint"
    run_available(candidates, checkpoint, sink, state_partitions=parts)
    append_end_marker(spark, control)
    run_available(candidates, checkpoint, sink)
    return read_batches(spark, out).select("window_end", "rank", "item_id", "cnt")


# Set-up and tear-down per task --------------------------------------------------------

# URL classes of the request classifier: (class, pattern), first match wins.
URL_CLASSES = [
    ("asset", r"\.(css|js|png|ico|jpg|woff2)(\?.*)?$"),
    ("api", r"^/api/"),
    ("search", r"^/search"),
    ("page", r"."),
]


class _Classifier:
    """A per-task resource: compiled patterns and a count of classified rows."""

    def __init__(self):
        self.patterns = [(name, re.compile(p, re.IGNORECASE)) for name, p in URL_CLASSES]
        self.rows = 0
        self.open = True

    def classify(self, url: str) -> str:
        for name, pattern in self.patterns:
            if pattern.search(url):
                return name
        return "other"

    def close(self) -> None:
        self.open = False


def _open_classifier():
    return _Classifier()


def _classify_batch(resource: _Classifier, pdf: pd.DataFrame) -> pd.DataFrame:
    resource.rows += len(pdf)
    kinds = [resource.classify(u) for u in pdf["url"].tolist()]
    return pd.DataFrame({"line_no": pdf["line_no"], "url_class": kinds})


def _close_classifier(resource: _Classifier) -> None:
    resource.close()


def user_function_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed request classified by URL with a per-task resource that is set up
    once before the task's first batch and torn down after its last."""
    rows, _ = parse_access_log(read_table(spark, base_dir, "access_log"))
    return with_lifecycle(
        rows.select("line_no", "url"),
        _open_classifier,
        _classify_batch,
        _close_classifier,
        "line_no bigint, url_class string",
    )


USER_FUNCTION_LIFECYCLE_SQL = """
WITH p AS (SELECT line_no, string_split(line, ' ') AS f FROM access_log),
r AS (
  SELECT line_no, f[7] AS url FROM p
  WHERE len(f) >= 7 AND length(f[7]) > 0
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
SELECT line_no,
  CASE WHEN regexp_matches(url, '\\.(css|js|png|ico|jpg|woff2)(\\?.*)?$', 'i') THEN 'asset'
       WHEN regexp_matches(url, '^/api/', 'i') THEN 'api'
       WHEN regexp_matches(url, '^/search', 'i') THEN 'search'
       WHEN regexp_matches(url, '.', 'i') THEN 'page'
       ELSE 'other' END AS url_class
FROM r
"""
