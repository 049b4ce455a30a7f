"""Ingest jobs: raw feeds to typed tables, with quarantined rejects.

Each feed has a pair of jobs, the typed rows and the rejects; together they hold every
input row exactly once. Parsing is pure column expressions, so a scan of raw lines
stays one vectorised pass with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.parsing import (
    decode_value,
    parse_access_log,
    parse_behavior_lines,
    parse_sensor_messages,
)
from eventide.sources.tables import read_table


def behavior_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw behaviour lines parsed by position into the five-field schema."""
    rows, _ = parse_behavior_lines(read_table(spark, base_dir, "behavior_csv"))
    return rows.select("line_no", "user_id", "item_id", "category_id", "behavior", "ts_s")


def behavior_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour lines that do not parse, kept verbatim."""
    _, rejects = parse_behavior_lines(read_table(spark, base_dir, "behavior_csv"))
    return rejects.select("line_no", "line")


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw web server log lines parsed into typed requests with a UTC event time."""
    rows, _ = parse_access_log(read_table(spark, base_dir, "access_log"))
    return rows.select("line_no", "ip", "user_id", "ts", "method", "url")


def access_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that do not parse, kept verbatim."""
    _, rejects = parse_access_log(read_table(spark, base_dir, "access_log"))
    return rejects.select("line_no", "line")


def sensor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the sensor topic with their values decoded to text."""
    records = read_table(spark, base_dir, "sensor_feed").where(F.col("topic") == F.lit("sensor"))
    return decode_value(records)


def sensor_feed_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records with their message values decoded from UTF-8."""
    return sensor_records(spark, base_dir).select("partition", "offset", "value")


def sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sensor readings: partition, offset, arrival timestamp, id, ts_s, temp, ts."""
    rows, _ = parse_sensor_messages(sensor_records(spark, base_dir))
    return rows


def sensor_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor messages parsed into typed readings with event time."""
    return sensor_readings(spark, base_dir).select(
        "partition", "offset", "id", "ts_s", "temp", "ts"
    )


def sensor_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor messages that are null or do not parse, kept verbatim."""
    _, rejects = parse_sensor_messages(sensor_records(spark, base_dir))
    return rejects.select("partition", "offset", "value")


# Reference SQL (DuckDB) for the jobs above.

_INT = "'[+-]?[0-9]+'"

BEHAVIOR_CSV_PARSED_SQL = f"""
WITH p AS (SELECT line_no, line, string_split(line, ',') AS f FROM behavior_csv),
t AS (
  SELECT line_no, line, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], {_INT}) THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], {_INT}) THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], {_INT}) THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
    f[4] AS behavior,
    CASE WHEN regexp_full_match(f[5], {_INT}) THEN TRY_CAST(f[5] AS BIGINT) END AS ts_s
  FROM p
)
SELECT *, coalesce(n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
                   AND category_id IS NOT NULL AND ts_s IS NOT NULL, false) AS ok
FROM t
"""

BEHAVIOR_CSV_INGEST_SQL = f"""
SELECT line_no, user_id, item_id, category_id, behavior, ts_s
FROM ({BEHAVIOR_CSV_PARSED_SQL}) WHERE ok
"""

BEHAVIOR_CSV_REJECTS_SQL = f"""
SELECT line_no, line FROM ({BEHAVIOR_CSV_PARSED_SQL}) WHERE NOT ok
"""

ACCESS_LOG_PARSED_SQL = """
WITH p AS (SELECT line_no, line, string_split(line, ' ') AS f FROM access_log),
t AS (
  SELECT line_no, line, len(f) AS n, f[1] AS ip, f[2] AS user_id,
    CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
    f[6] AS method, f[7] AS url
  FROM p
)
SELECT *, coalesce(n >= 7 AND length(url) > 0 AND ts IS NOT NULL, false) AS ok FROM t
"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT line_no, ip, user_id, ts, method, url FROM ({ACCESS_LOG_PARSED_SQL}) WHERE ok
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT line_no, line FROM ({ACCESS_LOG_PARSED_SQL}) WHERE NOT ok
"""

SENSOR_FEED_DECODE_SQL = """
SELECT "partition", "offset", decode(value) AS value FROM sensor_feed WHERE topic = 'sensor'
"""

SENSOR_PARSED_SQL = f"""
WITH d AS ({SENSOR_FEED_DECODE_SQL}),
p AS (SELECT *, string_split(value, ',') AS f FROM d),
t AS (
  SELECT "partition", "offset", value, len(f) AS n, f[1] AS id,
    CASE WHEN regexp_full_match(f[2], {_INT}) THEN TRY_CAST(f[2] AS BIGINT) END AS ts_s,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS temp
  FROM p
)
SELECT *, to_timestamp(ts_s) AS ts,
       coalesce(value IS NOT NULL AND n >= 3 AND length(id) > 0 AND ts_s IS NOT NULL
                AND temp IS NOT NULL, false) AS ok
FROM t
"""

SENSOR_FEED_INGEST_SQL = f"""
SELECT "partition", "offset", id, ts_s, temp, ts FROM ({SENSOR_PARSED_SQL}) WHERE ok
"""

SENSOR_FEED_REJECTS_SQL = f"""
SELECT "partition", "offset", value FROM ({SENSOR_PARSED_SQL}) WHERE NOT ok
"""
