"""Running streaming jobs over bounded feeds, with checkpointed, idempotent sinks.

A stored feed is read as a stream (one micro-batch per batch of new files). When the
feed ends, every open event-time window must still be closed, as a stream processor
does when its bounded source finishes. Spark keeps windows open until the watermark
passes them, so :func:`until_end` joins a second stream to the feed, whose only rows are
*end-of-input markers*. Their time is later than any that counts as an event time, so
they move the watermark past every real window, the trailing no-data batch emits these,
and the marker's own window never closes. All other columns of a marker are null.

Sinks are ``foreachBatch`` writers that put every micro-batch in its own
``batch_id=N`` folder with overwrite semantics: a retried batch replaces its own
output and never doubles it, and a restarted query continues from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.parsing import LAST_SECOND
from eventide.sources.tables import read_table_stream

# Time of the end-of-input marker in epoch seconds: later than any event time plus any
# watermark delay a job uses, and still within the range of timestamps.
END_OF_INPUT_S = LAST_SECOND + 100_000_000_000


def feed_stream(spark: SparkSession, base_dir: str, table: str, **options) -> DataFrame:
    """The stored feed ``table`` read as a stream. It may be one file or a folder of part files;
    a pattern takes either."""
    return read_table_stream(spark, f"{base_dir}/{table}.parque[t]", table, **options)


def until_end(rows: DataFrame, control_dir: str) -> DataFrame:
    """A stream with event times ``ts``, joined by the markers that land in ``control_dir``."""
    spark = rows.sparkSession
    spark.createDataFrame([], "end_s bigint").write.mode("append").parquet(control_dir)
    markers = spark.readStream.schema("end_s bigint").parquet(control_dir)
    return rows.unionByName(markers.select(F.timestamp_seconds("end_s").alias("ts")), allowMissingColumns=True)


def append_end_marker(spark: SparkSession, control_dir: str, after_s: int = 0) -> None:
    """Let the input end, ``after_s`` seconds later than usual if a job needs two markers."""
    spark.createDataFrame([(END_OF_INPUT_S + after_s,)], "end_s bigint").write.mode("append").parquet(control_dir)


def batch_writer(
    out_dir: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    label: str | None = None,
):
    """``foreachBatch`` function writing each micro-batch to ``out_dir/batch_id=N``.

    Overwriting the batch's own folder makes a retried batch idempotent. ``label``, when
    given, is added as a constant ``label`` column, so that several jobs can append to
    one table and stay apart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch, batch_id) if transform else batch
        if label is not None:
            result = result.withColumn("label", F.lit(label))
        result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def computed_once(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch`` functions that use their batch in several actions: the batch, state
    updates included, is computed once and kept until the function ends."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def ensure_table(
    spark: SparkSession, out_dir: str, schema: T.StructType | str, partition_by: str | None = None
) -> None:
    """Create an empty batch folder so that readers see the schema before any batch."""
    writer = spark.createDataFrame([], schema).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{out_dir}/batch_id=-1")


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their ``batch_id``."""
    return spark.read.parquet(out_dir)


def latest_per_key(table: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest batch for every key of an upsert table."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_l")
    return table.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Rows of a stored feed per state partition: the whole feed may arrive in one micro-batch.
ROWS_PER_STATE_TASK = 1_000_000


def state_partitions_for(spark: SparkSession, feed: DataFrame | None = None) -> int | None:
    """State partitions for a new streaming query: the cluster's default parallelism
    (total executor cores), so every micro-batch runs one state task per core rather
    than the batch-oriented shuffle default. For a large stored ``feed`` there are more, so that
    the memory of a state task does not grow with it."""
    try:
        cores = max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return None
    return cores if feed is None else max(cores, -(-feed.count() // ROWS_PER_STATE_TASK))


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
    state_partitions: int | None = None,
    trigger: dict | None = None,
):
    """Process everything available now, in micro-batches, and wait for the end.

    A new query takes ``state_partitions`` (default :func:`state_partitions_for`) as its
    number of shuffle and state partitions; Spark records it in the checkpoint, so a
    restarted query keeps it for its state. Rows that the query deals out before that follow the
    number given at each start, so give a restarted query the same one. State is kept in
    RocksDB, outside the heap, with a log of changes per batch. The session's own settings are
    left as they were. With another ``trigger``, the running query is returned at once.
    """
    spark = stream.sparkSession
    parts = state_partitions or state_partitions_for(spark)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    settings = {SHUFFLE_PARTITIONS: str(parts)} if parts else {}
    settings |= STATE_STORE
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if trigger is None:
        query.awaitTermination()
    return query
