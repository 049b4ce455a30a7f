"""Sensor statistics: counts and mean temperatures per sensor over several windows.

Readings come from the sensor topic, decoded and parsed (invalid messages are
quarantined). Every valid reading counts, redeliveries included. Event time is the
reading's own ``ts_s``; arrival time is the record's ``timestamp``, and arrival order
is ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix import running_agg
from eventide.operators.windows import floor_div, session_windows, sliding_window_agg, tumbling_end
from eventide.plans.ingest import sensor_readings
from eventide.streaming.changelog import as_changelog

_log = logging.getLogger(__name__)

TUMBLE_MS = 10_000
SLIDE_WINDOW_MS = 600_000
SLIDE_MS = 300_000
SESSION_GAP_MS = 600_000
PROCTIME_WINDOW_US = 600_000_000
DAY_MS = 86_400_000
DAY_US = 86_400_000_000
COUNT_WINDOW = 10
COUNT_SLIDE = 5


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_readings(spark, base_dir).where("ts is not null").withColumn(
        "event_ms", F.col("ts_s") * F.lit(1000)
    )


def _arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading with its arrival time; the reading's own time plays no part."""
    return sensor_readings(spark, base_dir).withColumn("arrival_us", F.unix_micros("timestamp"))


def sensor_window_stats_of(readings: DataFrame) -> DataFrame:
    stats = readings.groupBy(
        "id", tumbling_end(F.col("event_ms"), TUMBLE_MS).alias("window_end")
    ).agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))
    return stats.select("id", "cnt", "avg_temp", "window_end")


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count and mean temperature per sensor in tumbling ten-second windows."""
    readings = _readings(spark, base_dir)
    _log.info("readings: %s", readings.schema.simpleString())
    return sensor_window_stats_of(readings)


WINDOW_STATS_STATEMENT = """
SELECT true AS is_add, id, COUNT(*) AS cnt, AVG(temp) AS avg_temp,
       unix_millis(window.end) AS window_end
FROM {view}
GROUP BY id, window(ts, '10 seconds')
"""


def sensor_window_changelog(
    spark: SparkSession, base_dir: str, view_name: str = "sensor_readings"
) -> DataFrame:
    """The ten-second statistics as one SQL statement over a named view, delivered as
    change rows. A closed window never changes, so every row is an addition."""
    readings = _readings(spark, base_dir).withWatermark("ts", "2 seconds")
    readings.createOrReplaceTempView(view_name)
    return spark.sql(WINDOW_STATS_STATEMENT.format(view=view_name))


def sensor_sliding_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor in ten-minute windows sliding by five."""
    readings = _readings(spark, base_dir)
    stats = sliding_window_agg(
        readings, ["id"], "event_ms", SLIDE_WINDOW_MS, SLIDE_MS, sums={"temp_sum": "temp"}
    )
    return stats.select(
        "id", "window_end", "cnt", (F.col("temp_sum") / F.col("cnt")).alias("avg_temp")
    )


def sensor_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, sessions closed by ten minutes without readings."""
    readings = _readings(spark, base_dir)
    sessions = session_windows(
        readings,
        ["id"],
        "event_ms",
        SESSION_GAP_MS,
        {"n": F.count(F.lit(1)), "total": F.sum("temp")},
        [F.sum("n").alias("cnt"), (F.sum("total") / F.sum("n")).alias("avg_temp")],
        bucket_width=DAY_MS,
    )
    return sessions.select("id", "session_start", "session_end", "cnt", "avg_temp")


def sensor_proctime_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor in tumbling ten-minute windows of arrival
    time (the record timestamp) instead of event time."""
    readings = _arrivals(spark, base_dir)
    end_ms = (floor_div(F.col("arrival_us"), PROCTIME_WINDOW_US) + 1) * F.lit(PROCTIME_WINDOW_US // 1000)
    stats = readings.groupBy("id", end_ms.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp")
    )
    return stats.select("id", "window_end", "cnt", "avg_temp")


def sensor_proctime_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor in ten-minute windows of arrival time, sliding
    by five minutes."""
    readings = _arrivals(spark, base_dir).withColumn("arrival_ms", floor_div(F.col("arrival_us"), 1000))
    stats = sliding_window_agg(
        readings, ["id"], "arrival_ms", SLIDE_WINDOW_MS, SLIDE_MS, sums={"temp_sum": "temp"}
    )
    return stats.select(
        "id", "window_end", "cnt", (F.col("temp_sum") / F.col("cnt")).alias("avg_temp")
    )


def sensor_proctime_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, sessions closed by ten minutes in which nothing arrives."""
    sessions = session_windows(
        _arrivals(spark, base_dir),
        ["id"],
        "arrival_us",
        SESSION_GAP_MS * 1000,
        {"n": F.count(F.lit(1)), "total": F.sum("temp")},
        [F.sum("n").alias("cnt"), (F.sum("total") / F.sum("n")).alias("avg_temp")],
        bucket_width=DAY_US,
    )
    return sessions.select(
        "id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "cnt",
        "avg_temp",
    )


def numbered(readings: DataFrame) -> DataFrame:
    """Readings numbered 1, 2, ... per sensor in arrival order, as ``n``.

    The numbering is a running count split by arrival day, so a chatty sensor is
    numbered by many tasks.
    """
    return running_agg(
        readings,
        ["id"],
        ["arrival_us", "partition", "offset"],
        F.lit(1).cast("long"),
        "sum",
        "n",
        bucket=floor_div(F.col("arrival_us"), DAY_US),
    )


def sensor_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor over every complete block of ten readings."""
    readings = numbered(_arrivals(spark, base_dir))
    block = floor_div(F.col("n") - 1, COUNT_WINDOW) + 1
    stats = readings.groupBy("id", block.alias("window_no")).agg(
        F.count(F.lit(1)).alias("_k"),
        F.avg("temp").alias("avg_temp"),
        F.max("timestamp").alias("last_arrival"),
    )
    return stats.where(F.col("_k") == COUNT_WINDOW).select(
        "id", "window_no", "avg_temp", "last_arrival"
    )


def sensor_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor over the last ten readings, every five readings."""
    return sliding_means(numbered(_arrivals(spark, base_dir)))


def sliding_means(readings: DataFrame) -> DataFrame:
    """Means over the last ten of the numbered readings at every fifth one, where all ten are there.

    A reading numbered ``m`` belongs to the windows closing at ``n`` in ``[m, m + 9]``
    with ``n >= 10`` and ``(n - 10) % 5 == 0``: at most two, so the fan-out is small.
    """
    m = F.col("n")
    first_close = F.greatest(
        F.lit(COUNT_WINDOW),
        F.lit(COUNT_WINDOW) + (floor_div(m - COUNT_WINDOW + COUNT_SLIDE - 1, COUNT_SLIDE) * COUNT_SLIDE),
    )
    last_close = m + (COUNT_WINDOW - 1)
    fanned = readings.where(first_close <= last_close).select(
        "id",
        "temp",
        F.explode(F.sequence(first_close, last_close, F.lit(COUNT_SLIDE).cast("long"))).alias("close"),
    )
    stats = fanned.groupBy("id", "close").agg(
        F.count(F.lit(1)).alias("_k"), F.avg("temp").alias("avg_temp")
    )
    return stats.where(F.col("_k") == COUNT_WINDOW).select(
        "id", F.col("close").alias("n"), "avg_temp"
    )


# Reference SQL (DuckDB) for the jobs above.

_READINGS_SQL = """
WITH d AS (SELECT "partition", "offset", "timestamp", decode(value) AS value FROM sensor_feed
           WHERE topic = 'sensor'),
p AS (SELECT *, string_split(value, ',') AS f FROM d),
t AS (
  SELECT "partition", "offset", "timestamp", len(f) AS nf, f[1] AS id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_s,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS temp
  FROM p WHERE value IS NOT NULL
)
SELECT "partition", "offset", "timestamp", id, ts_s, temp, ts_s * 1000 AS t FROM t
WHERE nf >= 3 AND length(id) > 0 AND ts_s IS NOT NULL AND temp IS NOT NULL
"""

SENSOR_WINDOW_STATS_SQL = f"""
SELECT id, count(*)::BIGINT AS cnt, avg(temp) AS avg_temp, (t // 10000 + 1) * 10000 AS window_end
FROM ({_READINGS_SQL}) GROUP BY id, 4
"""

SENSOR_WINDOW_CHANGELOG_SQL = f"SELECT true AS is_add, * FROM ({SENSOR_WINDOW_STATS_SQL})"

SENSOR_SLIDING_STATS_SQL = f"""
SELECT id, (t // 300000 + i) * 300000 AS window_end, count(*)::BIGINT AS cnt, avg(temp) AS avg_temp
FROM ({_READINGS_SQL}), range(1, 3) AS r(i) GROUP BY ALL
"""

SENSOR_SESSION_STATS_SQL = f"""
WITH r AS ({_READINGS_SQL}),
m AS (
  SELECT id, t, temp,
    CASE WHEN lag(t) OVER (PARTITION BY id ORDER BY t) IS NULL
           OR t - lag(t) OVER (PARTITION BY id ORDER BY t) > 600000 THEN 1 ELSE 0 END AS s
  FROM r
), g AS (
  SELECT id, t, temp, sum(s) OVER (PARTITION BY id ORDER BY t
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM m
)
SELECT id, min(t) AS session_start, max(t) + 600000 AS session_end, count(*)::BIGINT AS cnt,
       avg(temp) AS avg_temp
FROM g GROUP BY id, sid
"""

SENSOR_PROCTIME_WINDOWS_SQL = f"""
SELECT id, (epoch_us("timestamp") // 600000000 + 1) * 600000 AS window_end,
       count(*)::BIGINT AS cnt, avg(temp) AS avg_temp
FROM ({_READINGS_SQL}) GROUP BY 1, 2
"""

SENSOR_PROCTIME_SLIDING_SQL = f"""
SELECT id, (epoch_us("timestamp") // 300000000 + i) * 300000 AS window_end,
       count(*)::BIGINT AS cnt, avg(temp) AS avg_temp
FROM ({_READINGS_SQL}), range(1, 3) AS r(i) GROUP BY ALL
"""

SENSOR_PROCTIME_SESSIONS_SQL = f"""
WITH m AS (
  SELECT id, "timestamp" AS arrived, temp,
    coalesce(epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY id ORDER BY "timestamp")
             > 600000000, true)::INT AS s
  FROM ({_READINGS_SQL})
), g AS (
  SELECT *, sum(s) OVER (PARTITION BY id ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM m
)
SELECT id, min(arrived) AS session_start, max(arrived) + INTERVAL 10 MINUTE AS session_end,
       count(*)::BIGINT AS cnt, avg(temp) AS avg_temp
FROM g GROUP BY id, sid
"""

_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS n
FROM ({_READINGS_SQL})
"""

SENSOR_COUNT_TUMBLING_SQL = f"""
SELECT id, ((n - 1) // 10 + 1)::BIGINT AS window_no, avg(temp) AS avg_temp, max("timestamp") AS last_arrival
FROM ({_NUMBERED_SQL}) GROUP BY 1, 2 HAVING count(*) = 10
"""

SENSOR_COUNT_SLIDING_SQL = f"""
WITH x AS ({_NUMBERED_SQL})
SELECT a.id, a.n::BIGINT AS n, avg(b.temp) AS avg_temp
FROM x a JOIN x b ON a.id = b.id AND b.n BETWEEN a.n - 9 AND a.n
WHERE a.n >= 10 AND (a.n - 10) % 5 = 0
GROUP BY a.id, a.n
"""
