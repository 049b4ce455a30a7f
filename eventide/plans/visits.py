"""Jobs about the course of visits: what follows what, where visits begin, how many overlap.

The row before or after another one of the same visitor is a running maximum or minimum over the ordered
rows, split by days (:func:`eventide.operators.prefix.running_agg`), so that a busy visitor is not
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.prefix import running_agg
from eventide.operators.ranking import top_n
from eventide.operators.windows import floor_div
from eventide.plans import ingest, items, pages
from eventide.sources.parsing import has_event_time
from eventide.sources.tables import read_table

GAP_S = 600
DAY_S = 86_400
HOUR_MS = 3_600_000


def viewed_next(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per item, the ``n`` items that most visitors view right after it, within ten minutes."""
    views = read_table(spark, base_dir, "user_behavior").where(
        (F.col("behavior") == F.lit("pv")) & has_event_time(F.col("ts_s"))
        & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    once = views.groupBy("user_id", "item_id", "ts_s").agg(F.min("line_no").alias("line_no"))
    paired = running_agg(once, ["user_id"], ["ts_s", "line_no"], F.struct("ts_s", "line_no", "item_id"), "max", "before",
                         inclusive=False, bucket=floor_div(F.col("ts_s"), DAY_S))
    moves = paired.where((F.col("ts_s") - F.col("before.ts_s") <= GAP_S) & (F.col("before.item_id") != F.col("item_id")))
    visitors = moves.groupBy(F.col("before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"), "user_id").agg(
        F.count("*").alias("times"))
    counts = visitors.groupBy("item_id", "next_item_id").agg(F.count("*").alias("visitors"))
    return top_n(counts, ["item_id"], [F.desc("visitors"), F.asc("next_item_id")], n).select(
        "item_id", "rank", "next_item_id", "visitors")


def channel_install_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per promotion channel, the users who clicked, then downloaded, then installed, then uninstalled.

    For each step the earliest event that follows the step before is enough."""
    events = read_table(spark, base_dir, "marketing_events").where("channel is not null and user_id is not null")
    mine = Window.partitionBy("channel", "user_id")
    steps = events.select("channel", "user_id", "behavior", "ts_ms").distinct()
    after = None
    for step in ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"):
        reached = F.col("behavior") == F.lit(step)
        if after:
            reached = reached & (F.col("ts_ms") >= F.col(after))
        steps = steps.withColumn(step, F.min(F.when(reached, F.col("ts_ms"))).over(mine))
        after = step
    users = steps.groupBy("channel", "user_id").agg(*(F.max(F.col(s).isNotNull()).alias(s) for s in ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")))
    names = {"CLICK": "clicked", "DOWNLOAD": "downloaded", "INSTALL": "installed", "UNINSTALL": "uninstalled"}
    return users.groupBy("channel").agg(*(F.count_if(s).alias(name) for s, name in names.items())).where("clicked > 0")


def landing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, the visits that begin there and those that end with that view."""
    requests = pages.page_view_filter(ingest.access_log_ingest(spark, base_dir)).select(
        "ip", "url", "line_no", F.unix_micros("ts").alias("at"))
    gap, day = GAP_S * 1_000_000, DAY_S * 1_000_000
    seen = running_agg(requests, ["ip"], ["at", "line_no"], F.col("at"), "max", "before", inclusive=False,
                       bucket=floor_div(F.col("at"), day))
    both = running_agg(seen, ["ip"], [F.desc("at"), F.desc("line_no")], F.col("at"), "min", "after", inclusive=False,
                       bucket=-floor_div(F.col("at"), day))
    begins = both.where(F.col("before").isNull() | (F.col("at") - F.col("before") > gap))
    alone = F.col("after").isNull() | (F.col("after") - F.col("at") > gap)
    return begins.groupBy("url").agg(F.count("*").alias("visits"), F.count_if(alone).alias("bounces"))


def peak_concurrent_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the largest number of sessions open at one instant and the first such instant."""
    sessions = items.user_sessions(spark, base_dir)
    changes = sessions.select(F.explode(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("step")))).alias("c")).groupBy(
        F.col("c.at").alias("at")).agg(F.sum("c.step").alias("step"))
    day = floor_div(F.col("at"), DAY_S * 1000)
    level = running_agg(changes, [], ["at"], F.col("step"), "sum", "open", bucket=day)
    spans = running_agg(level, [], [F.desc("at")], F.col("at"), "min", "until", inclusive=False, bucket=-day)
    hours = F.sequence(floor_div(F.col("at"), HOUR_MS), floor_div(F.col("until") - 1, HOUR_MS))
    by_hour = spans.where("open > 0").select("at", "open", F.explode(hours).alias("hour"))
    best = F.max(F.struct("open", (-F.greatest("at", F.col("hour") * HOUR_MS)).alias("at"))).alias("best")
    return by_hour.groupBy("hour").agg(best).select(
        ((F.col("hour") + 1) * HOUR_MS).alias("window_end"), F.col("best.open").alias("peak"), (-F.col("best.at")).alias("peak_at_ms"))


# Reference SQL (DuckDB) for the jobs above.

VIEWED_NEXT_SQL = """
WITH v AS (SELECT user_id, item_id, ts_s, min(line_no) AS line_no FROM user_behavior
           WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY ALL),
m AS (SELECT user_id, lag(item_id) OVER u AS item_id, item_id AS next_item_id, ts_s - lag(ts_s) OVER u AS gap
      FROM v WINDOW u AS (PARTITION BY user_id ORDER BY ts_s, line_no))
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(DISTINCT user_id) DESC, next_item_id) AS rank,
       next_item_id, count(DISTINCT user_id) AS visitors
FROM m WHERE gap <= 600 AND item_id <> next_item_id GROUP BY item_id, next_item_id QUALIFY rank <= 5
"""

CHANNEL_INSTALL_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM marketing_events WHERE channel IS NOT NULL)
SELECT c.channel, count(DISTINCT c.user_id) AS clicked, count(DISTINCT d.user_id) AS downloaded,
       count(DISTINCT i.user_id) AS installed, count(DISTINCT u.user_id) AS uninstalled
FROM e c
LEFT JOIN e d ON d.channel = c.channel AND d.user_id = c.user_id AND d.behavior = 'DOWNLOAD' AND d.ts_ms >= c.ts_ms
LEFT JOIN e i ON i.channel = c.channel AND i.user_id = c.user_id AND i.behavior = 'INSTALL' AND i.ts_ms >= d.ts_ms
LEFT JOIN e u ON u.channel = c.channel AND u.user_id = c.user_id AND u.behavior = 'UNINSTALL' AND u.ts_ms >= i.ts_ms
WHERE c.behavior = 'CLICK' GROUP BY c.channel
"""

LANDING_PAGES_SQL = f"""
WITH v AS (
  SELECT ip, url, ts, line_no, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER w > 600000000, true) AS begins
  FROM ({ingest.ACCESS_LOG_INGEST_SQL})
  WHERE method = 'GET' AND NOT regexp_matches(url, '[.](css|js|png|ico)$')
  WINDOW w AS (PARTITION BY ip ORDER BY ts, line_no)
), s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ip ORDER BY ts, line_no) AS visit FROM v),
g AS (SELECT first(url ORDER BY ts, line_no) AS url, count(*) AS n FROM s GROUP BY ip, visit)
SELECT url, count(*) AS visits, count(*) FILTER (WHERE n = 1) AS bounces FROM g GROUP BY url
"""

PEAK_CONCURRENT_VISITORS_SQL = f"""
WITH s AS ({items.USER_SESSIONS_SQL}),
h AS (SELECT session_start, session_end,
             unnest(range(session_start // 3600000, (session_end - 1) // 3600000 + 1)) AS hour FROM s),
p AS (SELECT DISTINCT hour, greatest(session_start, hour * 3600000) AS moment FROM h),
c AS (SELECT p.hour, moment, count(*) AS peak FROM p
      JOIN h ON h.hour = p.hour AND session_start <= moment AND session_end > moment GROUP BY ALL)
SELECT (hour + 1) * 3600000 AS window_end, peak, moment AS peak_at_ms
FROM c QUALIFY row_number() OVER (PARTITION BY hour ORDER BY peak DESC, moment) = 1
"""
