"""Message topics as streams, in the record layout of Spark's Kafka source.

The Kafka connector is a separate Spark package (``spark-sql-kafka-0-10``); it must be
on the classpath for :func:`topic_stream`. Stored topic dumps with the same columns
(``key, value, topic, partition, offset, timestamp, timestampType``) are read by
:func:`eventide.sources.tables.read_table` and flow through the same decode and parse
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "sensor",
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic``. A new query starts at ``starting_offsets`` (the latest by
    default); a restarted query continues from the offsets saved in its checkpoint,
    which plays the role of the consumer group's committed offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
