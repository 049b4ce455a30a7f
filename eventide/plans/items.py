"""Top items: the most-viewed items per sliding event-time window, and its relatives.

Views are behaviour rows whose ``behavior`` is exactly ``'pv'``; event time is
``ts_s`` epoch seconds. The ranking job counts views per item in one-hour windows
sliding by five minutes and keeps the top five per window, equal counts going to the
smaller ``item_id``.

Plan: scan (pruned to three columns, filter pushed into Parquet) -> partial count per
(item, five-minute pane) -> each pane becomes a range of 12 window indices, counted with
a running sum over range change points -> partial top-5 per window before the shuffle
-> final top-5.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.report import window_report
from eventide.operators.keyed import tasks_for
from eventide.operators.ranking import top_n
from eventide.operators.union import union_streams
from eventide.operators.windows import session_windows, sliding_window_agg, tumbling_end
from eventide.sources.parsing import event_seconds, has_event_time, parse_behavior_lines
from eventide.sources.tables import read_table

_log = logging.getLogger(__name__)

HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000
DAY_MS = 86_400_000


def page_views(behavior: DataFrame, behavior_value: str = "pv") -> DataFrame:
    """Rows whose behavior equals ``behavior_value`` exactly and that carry an event
    time and an item, with ``event_ms`` added."""
    return behavior.where(
        (F.col("behavior") == F.lit(behavior_value))
        & event_seconds(F.col("ts_s")).isNotNull()
        & F.col("item_id").isNotNull()
    ).withColumn("event_ms", event_seconds(F.col("ts_s")) * F.lit(1000))


def item_window_counts(
    behavior: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MIN_MS
) -> DataFrame:
    """``(window_end, item_id, cnt)``: views per item in every sliding window."""
    views = page_views(behavior).select("item_id", "event_ms")
    counts = sliding_window_agg(
        views, ["item_id"], "event_ms", size_ms, slide_ms, method="ranges", tasks=tasks_for(behavior)
    )
    return counts.select("window_end", "item_id", "cnt")


def rank_items(counts: DataFrame, n: int = 5, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` items per window by count, equal counts to the smaller item id."""
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n, rank_col)
    return ranked.select("window_end", rank_col, "item_id", "cnt")


def top_items_of(
    behavior: DataFrame, n: int = 5, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MIN_MS
) -> DataFrame:
    return rank_items(item_window_counts(behavior, size_ms, slide_ms), n)


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most-viewed items in every one-hour window sliding by five minutes."""
    return top_items_of(read_table(spark, base_dir, "user_behavior"))


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item in every one-hour window sliding by five minutes, unranked."""
    return item_window_counts(read_table(spark, base_dir, "user_behavior"))


def top_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most-viewed items of every UTC calendar day."""
    views = page_views(read_table(spark, base_dir, "user_behavior"))
    counts = views.groupBy(
        tumbling_end(F.col("event_ms"), DAY_MS).alias("window_end"), "item_id"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return rank_items(counts)


def top_items_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-item job over raw comma-separated lines; bad lines are quarantined and
    add nothing."""
    rows, _rejects = parse_behavior_lines(read_table(spark, base_dir, "behavior_csv"))
    return top_items_of(rows)


def window_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable text block per window listing its top five items."""
    ranked = top_items(spark, base_dir)
    return window_report(ranked, key_col="item_id")


def behavior_rowtime_view(
    spark: SparkSession, base_dir: str, view_name: str = "behavior_rowtime"
) -> DataFrame:
    """Behaviour rows with a declared event-time column ``ts``, registered as a view.

    Rows without an event time are left out. ``ts`` is declared as the event-time
    column with the feed's 200 ms disorder bound (it takes effect when the same plan
    runs on a stream), the view is registered under ``view_name`` for later SQL and its
    schema is logged.
    """
    rows = read_table(spark, base_dir, "user_behavior").where(has_event_time(F.col("ts_s")))
    view = rows.select(
        "line_no", "item_id", "behavior", F.timestamp_seconds("ts_s").alias("ts")
    ).withWatermark("ts", "200 milliseconds")
    view.createOrReplaceTempView(view_name)
    _log.info("view %s: %s", view_name, view.schema.simpleString())
    return spark.table(view_name)


def behavior_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiset union of the typed feed and the parsed CSV feed; duplicates kept."""
    cols = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
    typed = read_table(spark, base_dir, "user_behavior").select(*cols)
    parsed, _rejects = parse_behavior_lines(read_table(spark, base_dir, "behavior_csv"))
    return union_streams(typed, parsed.select(*cols))


def user_sessions(spark: SparkSession, base_dir: str, gap_s: int = 600) -> DataFrame:
    """Per user, event-time sessions closed by ``gap_s`` seconds without activity."""
    behavior = read_table(spark, base_dir, "user_behavior")
    rows = behavior.where(
        F.col("user_id").isNotNull() & event_seconds(F.col("ts_s")).isNotNull()
    )
    rows = rows.select("user_id", (event_seconds(F.col("ts_s")) * 1000).alias("event_ms"))
    sessions = session_windows(
        rows,
        ["user_id"],
        "event_ms",
        gap_s * 1000,
        {"n": F.count(F.lit(1))},
        [F.sum("n").alias("cnt")],
        bucket_width=DAY_MS,
        tasks=tasks_for(behavior),
    )
    return sessions.select("user_id", "session_start", "session_end", "cnt")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

PAGE_VIEW_ITEM_PANES_SQL = """
WITH v AS (
  SELECT item_id, ts_s * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
)
SELECT (t // 300000 + i) * 300000 AS window_end, item_id, count(*)::BIGINT AS cnt
FROM v, range(1, 13) AS r(i)
GROUP BY ALL
"""

ITEM_VIEW_COUNTS_SQL = PAGE_VIEW_ITEM_PANES_SQL

TOP_ITEMS_SQL = f"""
SELECT window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::BIGINT AS rank
  FROM ({PAGE_VIEW_ITEM_PANES_SQL})
) WHERE rank <= 5
"""

TOP_ITEMS_DAILY_SQL = """
SELECT window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::BIGINT AS rank
  FROM (
    SELECT (ts_s // 86400 + 1) * 86400000 AS window_end, item_id, count(*)::BIGINT AS cnt
    FROM user_behavior
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
  )
) WHERE rank <= 5
"""

BEHAVIOR_ROWTIME_VIEW_SQL = """
SELECT line_no, item_id, behavior, to_timestamp(ts_s) AS ts
FROM user_behavior WHERE ts_s IS NOT NULL
"""

USER_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, ts_s * 1000 AS t FROM user_behavior
  WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), m AS (
  SELECT user_id, t,
    CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
           OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 600000 THEN 1 ELSE 0 END AS s
  FROM r
), g AS (
  SELECT user_id, t, sum(s) OVER (PARTITION BY user_id ORDER BY t
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM m
)
SELECT user_id, min(t) AS session_start, max(t) + 600000 AS session_end, count(*)::BIGINT AS cnt
FROM g GROUP BY user_id, sid
"""


def _over_parsed_csv(sql: str) -> str:
    from eventide.plans.ingest import BEHAVIOR_CSV_INGEST_SQL

    return sql.replace("FROM user_behavior", f"FROM ({BEHAVIOR_CSV_INGEST_SQL})")


TOP_ITEMS_FROM_CSV_SQL = _over_parsed_csv(TOP_ITEMS_SQL)

WINDOW_REPORT_TEXT_SQL = f"""
SELECT window_end,
  '=======================' || chr(10) || '窗口结束时间'
  || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No ' || rank || ': 商品ID = ' || item_id || ' 热门度 = ' || cnt || chr(10), '' ORDER BY rank)
  || '======================' || chr(10) || chr(10) AS report
FROM ({TOP_ITEMS_SQL}) GROUP BY window_end
"""


def _behavior_union_sql() -> str:
    from eventide.plans.ingest import BEHAVIOR_CSV_INGEST_SQL

    cols = "user_id, item_id, category_id, behavior, ts_s"
    return (
        f"SELECT {cols} FROM user_behavior UNION ALL "
        f"SELECT {cols} FROM ({BEHAVIOR_CSV_INGEST_SQL})"
    )


BEHAVIOR_UNION_SQL = _behavior_union_sql()


def top_categories(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most-viewed categories in every one-hour window sliding by five
    minutes; equal counts go to the smaller category id."""
    views = page_views(read_table(spark, base_dir, "user_behavior")).where(
        F.col("category_id").isNotNull()
    )
    counts = sliding_window_agg(
        views.select("category_id", "event_ms"), ["category_id"], "event_ms", HOUR_MS,
        FIVE_MIN_MS, method="ranges",
    )
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("category_id")], n)
    return ranked.select("window_end", "rank", "category_id", "cnt")


TOP_CATEGORIES_SQL = """
WITH v AS (
  SELECT category_id, ts_s * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
), c AS (
  SELECT (t // 300000 + i) * 300000 AS window_end, category_id, count(*)::BIGINT AS cnt
  FROM v, range(1, 13) AS r(i) GROUP BY ALL
)
SELECT window_end, rank, category_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id)::BIGINT AS rank
  FROM c
) WHERE rank <= 5
"""
