"""eventide: clickstream and event-stream analytics on Spark.

Every operator is a plain function from DataFrame to DataFrame built on Spark SQL
and Structured Streaming. The jobs in :mod:`eventide.plans` read tables from a
folder of Parquet files and return DataFrames; :mod:`eventide.streaming` holds the
streaming forms with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
