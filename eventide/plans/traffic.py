"""Hourly traffic: page views (PV) and unique visitors (UV) per tumbling hour.

Views are behaviour rows with ``behavior`` exactly ``'pv'`` and an event time.
Distinct counting is always done in two shuffles, first by (hour, visitor) and then by
hour, so one busy hour is spread over many tasks instead of holding all its visitors
in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_distinct_parts, offset_hash
from eventide.operators.keyed import key_by, tasks_for
from eventide.operators.prefix import line_bucket, running_agg
from eventide.operators.windows import tumbling_end
from eventide.sources.parsing import has_event_time
from eventide.sources.tables import read_table

HOUR_MS = 3_600_000
SALT_BUCKETS = 10
LINE_BUCKET = 1 << 20
DAY_MS = 86_400_000


def hourly_views(behavior: DataFrame) -> DataFrame:
    """Views with ``window_end``, the end of their epoch-aligned hour in ms."""
    views = behavior.where((F.col("behavior") == F.lit("pv")) & has_event_time(F.col("ts_s")))
    return views.withColumn("window_end", tumbling_end(F.col("ts_s") * 1000, HOUR_MS))


def page_views_hourly_of(behavior: DataFrame) -> DataFrame:
    views = hourly_views(behavior)
    return views.groupBy("window_end").agg(F.count(F.lit(1)).alias("pv"))


def page_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views per tumbling event-time hour."""
    return page_views_hourly_of(read_table(spark, base_dir, "user_behavior"))


def page_views_hourly_salted(
    spark: SparkSession, base_dir: str, buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Hourly page views as partial counts over ``buckets`` salted keys, then summed.

    The salt is a hash of the arrival position, so the split is the same on every retry
    and the result never depends on it.
    """
    views = hourly_views(read_table(spark, base_dir, "user_behavior"))
    salt = F.pmod(F.xxhash64("line_no"), F.lit(buckets))
    partial = views.groupBy("window_end", salt.alias("salt")).agg(F.count(F.lit(1)).alias("part"))
    return partial.groupBy("window_end").agg(F.sum("part").cast("long").alias("pv"))


def hour_visitors(behavior: DataFrame) -> DataFrame:
    """One row per (hour, non-null user) with views in that hour."""
    views = hourly_views(behavior).where(F.col("user_id").isNotNull())
    return views.groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("views"))


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct visitors per tumbling hour."""
    visitors = hour_visitors(read_table(spark, base_dir, "user_behavior"))
    return visitors.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def bitmap_distinct(df: DataFrame, keys: list[str], offset_col: str, out: str, tasks: int | None = None) -> DataFrame:
    """Distinct offsets per key, counted as set bits of 32,768-bit bitmap buckets.

    State per key is bounded by the offset range (2**29 bits = 64 MiB at most) however
    many visitors arrive. A bucket's offsets are brought together first, by ``tasks`` tasks:
    the bitmaps of sparse buckets would take 4 KiB per row to shuffle and sort.
    """
    bucket, position = bitmap_distinct_parts(F.col(offset_col))
    placed = key_by(df.select(*keys, bucket.alias("_bucket"), position.alias("_position")), [*keys, "_bucket"], tasks)
    per_bucket = placed.groupBy(*keys, "_bucket").agg(
        F.bitmap_count(F.bitmap_construct_agg("_position")).alias("_bits")
    )
    return per_bucket.groupBy(*keys).agg(F.sum("_bits").cast("long").alias(out))


def visitor_offsets(behavior: DataFrame) -> DataFrame:
    views = hourly_views(behavior).where(F.col("user_id").isNotNull())
    return views.withColumn("offset", offset_hash(F.col("user_id")))


def unique_visitors_bitmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors per hour as distinct 29-bit hash offsets of the user id."""
    offsets = visitor_offsets(read_table(spark, base_dir, "user_behavior"))
    return bitmap_distinct(offsets, ["window_end"], "offset", "uv")


def unique_visitors_running(
    spark: SparkSession, base_dir: str, line_bucket_width: int = LINE_BUCKET
) -> DataFrame:
    """A new hourly count each time a view with an unseen offset arrives in its hour.

    The first arrival of every (hour, offset) is found by aggregation; its count is the
    number of first arrivals of the hour up to it in arrival order, a running count
    split by arrival position so that no hour sorts in one task.
    """
    offsets = visitor_offsets(read_table(spark, base_dir, "user_behavior"))
    firsts = offsets.groupBy("window_end", "offset").agg(F.min("line_no").alias("line_no"))
    counted = running_agg(
        firsts,
        ["window_end"],
        ["line_no"],
        F.lit(1).cast("long"),
        "sum",
        "uv",
        bucket=line_bucket("line_no", line_bucket_width),
    )
    return counted.select("window_end", "uv", "line_no")


def unique_visitors_approx(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per hour with HyperLogLog++ sketches of fixed size."""
    views = hourly_views(read_table(spark, base_dir, "user_behavior")).where(
        F.col("user_id").isNotNull()
    )
    return views.groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_approx")
    )


def hourly_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: page views, exact visitors and bitmap visitors side by side.

    One scan and one shuffle by (hour, user) feed all three counts: views per
    (hour, user) sum to PV, their non-null users are the UV, and their offsets fill the
    bitmaps.
    """
    behavior = read_table(spark, base_dir, "user_behavior")
    tasks = tasks_for(behavior)
    views = hourly_views(behavior).select("window_end", "user_id")
    if tasks:
        views = key_by(views, ["window_end", "user_id"], tasks)
    per_user = views.groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("views"))
    totals = per_user.groupBy("window_end").agg(
        F.sum("views").cast("long").alias("pv"),
        F.count("user_id").cast("long").alias("uv"),
    )
    offsets = per_user.where(F.col("user_id").isNotNull()).withColumn(
        "offset", offset_hash(F.col("user_id"))
    )
    bits = bitmap_distinct(offsets, ["window_end"], "offset", "uv_bitmap", tasks)
    joined = totals.join(bits, "window_end", "left")
    return joined.select(
        "window_end", "pv", "uv", F.coalesce("uv_bitmap", F.lit(0).cast("long")).alias("uv_bitmap")
    )


# Reference SQL (DuckDB) for the jobs above.

PAGE_VIEWS_HOURLY_SQL = """
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end, count(*)::BIGINT AS pv
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end, count(DISTINCT user_id)::BIGINT AS uv
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""


def visitor_offset_sql(col: str) -> str:
    """DuckDB form of the visitor hash of :func:`eventide.functions.hashing.offset_hash`."""
    return (
        f"CASE WHEN {col} IS NOT NULL THEN "
        "list_reduce(list_prepend(0::BIGINT, list_transform(string_split("
        f"{col}::VARCHAR, ''), lambda c: ascii(c)::BIGINT)), "
        "lambda h, c: (h * 61 + c) % 536870912) END"
    )


UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end,
       count(DISTINCT {visitor_offset_sql('user_id')})::BIGINT AS uv
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""

UNIQUE_VISITORS_RUNNING_SQL = f"""
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY line_no)::BIGINT AS uv,
       line_no
FROM (
  SELECT (ts_s // 3600 + 1) * 3600000 AS window_end, {visitor_offset_sql('user_id')} AS o,
         min(line_no) AS line_no
  FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2
)
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv,
       count(DISTINCT {visitor_offset_sql('user_id')})::BIGINT AS uv_bitmap
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY 1
"""


# Behaviour values of the funnel, in funnel order.
FUNNEL_BEHAVIORS = ("pv", "fav", "cart", "buy")


def behavior_funnel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tumbling hour: views, favourites, cart additions and purchases (behaviour
    values matched exactly), distinct buyers, and purchases per thousand views.

    One pass with conditional counts; distinct buyers go through (hour, user) first."""
    rows = read_table(spark, base_dir, "user_behavior").where(has_event_time(F.col("ts_s")))
    hourly = rows.withColumn("window_end", tumbling_end(F.col("ts_s") * 1000, HOUR_MS))
    per_user = hourly.groupBy("window_end", "user_id").agg(
        *[F.count_if(F.col("behavior") == F.lit(b)).alias(b) for b in FUNNEL_BEHAVIORS]
    )
    funnel = per_user.groupBy("window_end").agg(
        *[F.sum(b).cast("long").alias(b) for b in FUNNEL_BEHAVIORS],
        F.count_if(F.col("user_id").isNotNull() & (F.col("buy") > 0)).cast("long").alias("buyers"),
    )
    per_mille = F.when(F.col("pv") > 0, F.round(F.col("buy") * 1000.0 / F.col("pv"), 3))
    return funnel.select(
        "window_end", *FUNNEL_BEHAVIORS, "buyers", per_mille.alias("buys_per_1000_views")
    )


BEHAVIOR_FUNNEL_HOURLY_SQL = """
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv, count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy,
       count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END)::BIGINT AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN round(count(*) FILTER (WHERE behavior = 'buy') * 1000.0 / count(*) FILTER (WHERE behavior = 'pv'), 3) END
         AS buys_per_1000_views
FROM user_behavior WHERE ts_s IS NOT NULL GROUP BY 1
"""


def category_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and category: views, favourites, cart additions and purchases
    (behaviour values matched exactly), distinct buyers, and purchases per thousand
    views. Rows without a category or event time are left out.

    The busy category of the feed collapses in the map-side partial aggregation;
    distinct buyers go through (day, category, user) first."""
    rows = read_table(spark, base_dir, "user_behavior").where(
        has_event_time(F.col("ts_s")) & F.col("category_id").isNotNull()
    )
    daily = rows.withColumn("window_end", tumbling_end(F.col("ts_s") * 1000, DAY_MS))
    per_user = daily.groupBy("window_end", "category_id", "user_id").agg(
        *[F.count_if(F.col("behavior") == F.lit(b)).alias(b) for b in FUNNEL_BEHAVIORS]
    )
    funnel = per_user.groupBy("window_end", "category_id").agg(
        *[F.sum(b).cast("long").alias(b) for b in FUNNEL_BEHAVIORS],
        F.count_if(F.col("user_id").isNotNull() & (F.col("buy") > 0)).cast("long").alias("buyers"),
    )
    per_mille = F.when(F.col("pv") > 0, F.round(F.col("buy") * 1000.0 / F.col("pv"), 3))
    return funnel.select(
        "window_end", "category_id", *FUNNEL_BEHAVIORS, "buyers",
        per_mille.alias("buys_per_1000_views"),
    )


CATEGORY_CONVERSION_DAILY_SQL = """
SELECT (ts_s // 86400 + 1) * 86400000 AS window_end, category_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv, count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy,
       count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END)::BIGINT AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN round(count(*) FILTER (WHERE behavior = 'buy') * 1000.0 / count(*) FILTER (WHERE behavior = 'pv'), 3) END
         AS buys_per_1000_views
FROM user_behavior WHERE ts_s IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2
"""


def page_views_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable text block per hour with its page-view total."""
    from eventide.functions.report import total_report

    return total_report(page_views_hourly(spark, base_dir), "pv")


PAGE_VIEWS_HOURLY_REPORT_SQL = f"""
SELECT window_end,
  '=======================' || chr(10) || '窗口结束时间'
  || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || '页面浏览量：' || pv || chr(10) || '======================' || chr(10) || chr(10) AS report
FROM ({PAGE_VIEWS_HOURLY_SQL})
"""
