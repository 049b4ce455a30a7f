"""Visitor journeys: what led to a purchase, what became of a cart, and who comes back.

The first two jobs match every row with the nearest earlier or later event of the same
visitor. Both sides are put on one time line and a running maximum or minimum carries the
nearest match along, so there is no join between all events of a visitor. The running
value is computed per day of the time line (:func:`eventide.operators.prefix.running_agg`),
which spreads a very busy visitor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix import running_agg
from eventide.operators.windows import floor_div
from eventide.sources.parsing import event_seconds
from eventide.sources.tables import read_table

DAY_S = 86_400
DAY_MS = 86_400_000
# Seconds whose milliseconds still fit a 64-bit integer; times beyond are moved to the limit.
LAST_MS_SECOND = 9_000_000_000_000_000


def last_touch(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """``purchases`` (``line_no, user_id, ts_s``) with the ``channel`` and time of the latest
    click (``user_id, channel, ts_ms``) of the same user at or before the purchase. Clicks at
    the same time count as one, on the channel that sorts first."""
    touches = clicks.groupBy("user_id", "ts_ms").agg(F.min("channel").alias("channel")).select(
        "user_id", F.col("ts_ms").alias("at"), F.lit(0).alias("side"), F.lit(None).cast("long").alias("line_no"),
        F.struct(F.col("ts_ms").alias("click_ms"), "channel").alias("click"),
    )
    bounded = F.greatest(F.least("ts_s", F.lit(LAST_MS_SECOND)), F.lit(-LAST_MS_SECOND))
    bought = purchases.select("user_id", (bounded * 1000).alias("at"), F.lit(1).alias("side"), "line_no")
    line = touches.unionByName(bought, allowMissingColumns=True)
    matched = running_agg(line, ["user_id"], ["at", "side"], F.col("click"), "max", "last",
                          bucket=floor_div(F.col("at"), DAY_MS))
    return matched.where("side = 1").select("line_no", "user_id", "last.channel", "last.click_ms")


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase credited to the promotion channel that its buyer clicked last."""
    purchases = read_table(spark, base_dir, "user_behavior").where(
        "behavior = 'buy' and user_id is not null and ts_s is not null")
    clicks = read_table(spark, base_dir, "marketing_events").where(
        "behavior = 'CLICK' and channel is not null and user_id is not null and ts_ms is not null")
    return last_touch(purchases, clicks)


def next_purchase(events: DataFrame) -> DataFrame:
    """Every ``cart`` row with the next ``buy`` row of the same user and item: the one with the
    smallest time not before the cart's, then the smallest ``line_no``.

    The time line runs backwards (``~ts_s`` is ``-ts_s - 1`` and cannot overflow), so that the
    nearest later purchase is a running minimum."""
    back = F.bitwise_not("ts_s")
    is_cart = F.col("behavior") == "cart"
    line = events.select("line_no", "user_id", "item_id", "ts_s", back.alias("back"), is_cart.alias("is_cart"))
    purchase = F.when(~F.col("is_cart"), F.struct("ts_s", "line_no"))
    matched = running_agg(line, ["user_id", "item_id"], ["back", "is_cart"], purchase, "min", "next",
                          bucket=floor_div(F.col("back"), DAY_S))
    return matched.where("is_cart").select(
        "line_no", "user_id", "item_id", F.col("next.line_no").alias("buy_line_no"),
        F.try_subtract("next.ts_s", "ts_s").alias("wait_s"),
    )


def cart_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cart addition with the purchase that followed it and the seconds in between;
    both are null for carts that stayed unpaid."""
    return next_purchase(read_table(spark, base_dir, "user_behavior").where(
        "behavior in ('cart', 'buy') and user_id is not null and item_id is not null and ts_s is not null"))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first visit, how many of its visitors have views on each later day.

    Views are reduced to distinct (visitor, day) pairs before anything is grouped by visitor."""
    views = read_table(spark, base_dir, "user_behavior").where("behavior = 'pv' and user_id is not null")
    day = floor_div(event_seconds(F.col("ts_s")), DAY_S).cast("int")
    days = views.select("user_id", day.alias("day")).where("day is not null").distinct()
    visitors = days.groupBy("user_id").agg(F.min("day").alias("first"), F.collect_list("day").alias("days"))
    seen = visitors.select("first", F.explode("days").alias("day"))
    return seen.groupBy("first", "day").agg(F.count(F.lit(1)).alias("visitors")).select(
        F.date_from_unix_date("first").alias("cohort_day"), (F.col("day") - F.col("first")).alias("days_later"), "visitors")


# Reference SQL (DuckDB) for the jobs above.

PURCHASE_ATTRIBUTION_SQL = """
SELECT b.line_no, b.user_id, c.channel, c.ts_ms AS click_ms
FROM (SELECT * FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts_s IS NOT NULL) b
LEFT JOIN (
  SELECT user_id, ts_ms, min(channel) AS channel FROM marketing_events
  WHERE behavior = 'CLICK' AND channel IS NOT NULL GROUP BY ALL
) c ON c.user_id = b.user_id AND c.ts_ms <= b.ts_s * 1000
QUALIFY row_number() OVER (PARTITION BY b.line_no ORDER BY c.ts_ms DESC NULLS LAST) = 1
"""

CART_TO_PURCHASE_SQL = """
SELECT c.line_no, c.user_id, c.item_id, b.line_no AS buy_line_no, b.ts_s - c.ts_s AS wait_s
FROM (SELECT * FROM user_behavior WHERE behavior = 'cart' AND user_id IS NOT NULL
      AND item_id IS NOT NULL AND ts_s IS NOT NULL) c
LEFT JOIN (SELECT * FROM user_behavior WHERE behavior = 'buy') b
  ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts_s >= c.ts_s
QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY b.ts_s NULLS LAST, b.line_no) = 1
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts_s // 86400 AS day FROM user_behavior
           WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_s IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first FROM d)
SELECT DATE '1970-01-01' + first::INT AS cohort_day, (day - first)::INT AS days_later, count(*)::BIGINT AS visitors
FROM f GROUP BY ALL
"""
