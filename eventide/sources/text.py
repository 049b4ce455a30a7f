"""Text files as one row per line, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, stream: bool = False, **options) -> DataFrame:
    """One row per line of the text files at ``path``: ``value`` (the line without its
    line break, nothing trimmed) and ``file`` (the file it came from).

    With ``stream=True`` new files in the folder become micro-batches.
    """
    reader = spark.readStream if stream else spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"))
