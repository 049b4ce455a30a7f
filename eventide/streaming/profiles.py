"""Tables about users that stay current while the behaviour feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.landing import stream_in_parts
from eventide.streaming.runner import run_available

PROFILE = "user_id bigint, first_s bigint, last_s bigint, views bigint, favourites bigint, carts bigint, purchases bigint"
ACTIONS = {"views": "pv", "favourites": "fav", "carts": "cart", "purchases": "buy"}


def profiles_of(behavior: DataFrame) -> DataFrame:
    """First and last activity of every user and how often each action occurs; on a stream, the
    counts live in Spark's state and every batch returns the users it changed."""
    known = behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    return known.groupBy("user_id").agg(
        F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s"),
        *(F.count_if(F.col("behavior") == action).alias(name) for name, action in ACTIONS.items()))


def user_profiles_stream(spark: SparkSession, base_dir: str, parts: int = 6) -> DataFrame:
    """One profile per user, replaced whenever a batch brings news of that user, in a table that
    is compacted as it grows. The stream is stopped and restarted between the ``parts`` of the feed."""
    root = scratch_path(spark, "user-profiles")
    table = KeyedTable(spark, f"{root}/profiles", ["user_id"], PROFILE)
    stream_in_parts(read_table(spark, base_dir, "user_behavior"), "user_behavior", "line_no", root, parts, lambda stream: run_available(
        profiles_of(stream), f"{root}/checkpoint", table.upsert, "update"))
    return table.read()


# The same profiles from the whole feed.
USER_PROFILES_SQL = """
SELECT user_id, min(ts_s) AS first_s, max(ts_s) AS last_s,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'fav') AS favourites,
       count(*) FILTER (WHERE behavior = 'cart') AS carts, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY user_id
"""
