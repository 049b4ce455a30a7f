"""Fixed schemas of the shop's feeds and a reader that never infers them.

Each feed is stored as ``<name>.parquet`` below a base folder. Reading with an
explicit schema keeps the plan stable across files and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]
)

RAW_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

MARKETING_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# The record layout of a message topic as Spark's Kafka source delivers it.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TEXT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

STUDENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("classes", T.IntegerType()),
        T.StructField("grade", T.DoubleType()),
    ]
)

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_csv": RAW_LINES,
    "access_log": RAW_LINES,
    "marketing_events": MARKETING_EVENTS,
    "sensor_feed": TOPIC_RECORDS,
    "text_lines": TEXT_LINES,
    "students": STUDENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Read the files of one feed as an unbounded stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path)
