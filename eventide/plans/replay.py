"""The behaviour feed as the streaming top-item job sees it, replayed in batch.

Rows arrive in ``line_no`` order. Before each row the watermark is the largest event
time of all earlier rows (whatever their behaviour) minus a 200 ms disorder bound. A
one-hour window sliding by five minutes fires when the watermark reaches its end, and
the top-item job has no allowed lateness, so a view is dropped from every window that
has already fired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import tasks_for
from eventide.operators.lateness import min_accepted_end, watermark_before
from eventide.operators.windows import sliding_window_agg
from eventide.plans.items import FIVE_MIN_MS, HOUR_MS, rank_items
from eventide.sources.parsing import event_seconds
from eventide.sources.tables import read_table

DISORDER_MS = 200


def behavior_with_watermark(
    spark: SparkSession, base_dir: str, disorder_ms: int = DISORDER_MS
) -> DataFrame:
    rows = read_table(spark, base_dir, "user_behavior").withColumn(
        "event_ms", event_seconds(F.col("ts_s")) * F.lit(1000)
    )
    return watermark_before(rows, "line_no", "event_ms", disorder_ms)


def watermark_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per behaviour row, its event time in ms and the watermark in force before it."""
    return behavior_with_watermark(spark, base_dir).select("line_no", "event_ms", "wm")


def top_items_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five items per window over the views the streaming job accepts; views whose
    windows had already fired are dropped silently from those windows."""
    rows = behavior_with_watermark(spark, base_dir)
    views = rows.where(
        (F.col("behavior") == F.lit("pv")) & F.col("event_ms").isNotNull() & F.col("item_id").isNotNull()
    ).select("item_id", "event_ms", min_accepted_end(F.col("wm"), 0).alias("min_end"))
    counts = sliding_window_agg(
        views, ["item_id"], "event_ms", HOUR_MS, FIVE_MIN_MS, min_end_col="min_end",
        method="ranges", tasks=tasks_for(read_table(spark, base_dir, "user_behavior")),
    )
    return rank_items(counts.select("window_end", "item_id", "cnt"))


# Reference SQL (DuckDB) for the jobs above.

WATERMARK_REPLAY_SQL = """
SELECT line_no, ts_s * 1000 AS event_ms,
       max(ts_s * 1000) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 200 AS wm
FROM user_behavior
"""

TOP_ITEMS_REPLAY_SQL = f"""
WITH w AS ({WATERMARK_REPLAY_SQL}),
v AS (
  SELECT u.item_id, w.event_ms AS t, w.wm FROM user_behavior u JOIN w USING (line_no)
  WHERE u.behavior = 'pv' AND u.ts_s IS NOT NULL AND u.item_id IS NOT NULL
),
c AS (
  SELECT (t // 300000 + i) * 300000 AS window_end, item_id, count(*)::BIGINT AS cnt
  FROM v, range(1, 13) AS r(i)
  WHERE wm IS NULL OR wm < (t // 300000 + i) * 300000 - 1
  GROUP BY ALL
)
SELECT window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::BIGINT AS rank FROM c
) WHERE rank <= 5
"""
