"""The user-function operators on small rows, compared with plain Python."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.user import (
    filter_rows,
    flat_map,
    fold_per_key,
    incremental_aggregate,
    key_by_function,
    map_values,
    window_apply,
    with_lifecycle,
)
from eventide.operators.union import union_streams


def _upper_or_none(value):
    return None if value is None else value.upper()


def _is_long(value):
    return value is not None and len(value) > 2


def _first_char(value):
    return (value or "?")[:1]


def test_map_filter_and_key_with_nulls(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "abcd"), (4, "xyz")], "id long, s string")
    mapped = {r.id: r.u for r in df.select("id", map_values(_upper_or_none, T.StringType(), "s").alias("u")).collect()}
    assert mapped == {1: "AB", 2: None, 3: "ABCD", 4: "XYZ"}
    assert sorted(r.id for r in filter_rows(df, _is_long, "s").collect()) == [3, 4]
    keyed = key_by_function(df, _first_char, T.StringType(), "s")
    placed = keyed.select("key", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("key").count().where("count > 1").count() == 0


def _pairs(rec):
    for i in range(rec["n"]):
        yield {"id": rec["id"], "i": i}


def test_flat_map_zero_or_many_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, 3), (3, 1)], "id long, n long")
    got = sorted((r.id, r.i) for r in flat_map(df, _pairs, "id long, i long").collect())
    assert got == [(2, 0), (2, 1), (2, 2), (3, 0)]


def _concat(state, rec):
    return (state or "") + rec["c"]


def _emit(rec, state):
    return {"seq": rec["seq"], "k": rec["k"], "acc": state}


def test_fold_per_key_keeps_arrival_order(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 2}", chr(97 + i % 26)) for i in range(120)]
    df = spark.createDataFrame(rows, "seq long, k string, c string").repartition(7)
    got = {r.seq: r.acc for r in fold_per_key(df, "k", ["seq"], _concat, _emit,
                                               "seq long, k string, acc string").collect()}
    state: dict = {}
    for seq, k, c in rows:
        state[k] = state.get(k, "") + c
        assert got[seq] == state[k]


def _create():
    return [0, 0]


def _add(acc, rec):
    return [acc[0] + 1, acc[1] + rec["v"]]


def _merge(a, b):
    return [a[0] + b[0], a[1] + b[1]]


def _result(acc):
    return float(acc[1]) / acc[0]


def test_incremental_aggregate_with_a_hot_key(spark):
    rows = [("hot" if i % 10 else f"k{i % 4}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(9)
    got = {r.k: r.value for r in incremental_aggregate(
        df, ["k"], _create, _add, _merge, _result, T.DoubleType()).collect()}
    want: dict = {}
    for k, v in rows:
        n, s = want.get(k, (0, 0))
        want[k] = (n + 1, s + v)
    assert got == {k: s / n for k, (n, s) in want.items()}


def _describe(rec):
    return {"k": rec["k"], "span": rec["window_end"] - rec["window_start"], "cnt": rec["cnt"]}


def test_window_apply_sees_bounds_and_aggregate(spark):
    df = spark.createDataFrame([("a", 0, 10, 3), ("b", 10, 20, 1)],
                               "k string, window_start long, window_end long, cnt long")
    got = sorted(tuple(r) for r in window_apply(df, _describe, "k string, span long, cnt long").collect())
    assert got == [("a", 10, 3), ("b", 10, 1)]


def _open():
    return {"id": uuid.uuid4().hex, "open": True}


def _tag(resource, pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"v": pdf["v"], "resource": resource["id"]})


def _close(resource):
    resource["open"] = False


def test_lifecycle_sets_up_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=5).withColumnRenamed("id", "v")
    tagged = with_lifecycle(df, _open, _tag, _close, "v long, resource string")
    per_task = tagged.select("resource", F.spark_partition_id().alias("p")).distinct()
    assert per_task.count() == 5
    assert per_task.groupBy("p").count().where("count > 1").count() == 0
    assert tagged.count() == 1000


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, s string")
    b = spark.createDataFrame([("x", 1)], "s string, id long")
    c = spark.createDataFrame([(2, None)], "id long, s string")
    assert sorted(tuple(r) for r in union_streams(a, b, c).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, None)]


class _CountUntilQuiet:
    """Counts a user's rows and reports the count once the watermark passes one second
    after the user's latest row; the state is then cleared."""

    def process(self, key, rows, state):
        state.value = (state.value or 0) + len(rows)
        state.set_timer(int(rows["ts_s"].max()) * 1000 + 1000)
        return []

    def on_timer(self, key, state):
        out = [{"user_id": int(key[0]), "cnt": int(state.value)}]
        state.clear()
        return out


def test_keyed_process_timers_emit_and_clear(spark, tmp_path):
    from eventide.sources.tables import USER_BEHAVIOR
    from eventide.streaming.keyed import KeyedProcessor, keyed_process
    from eventide.streaming.runner import append_end_marker, batch_writer, read_batches, run_available, until_end

    processor = type("Counter", (KeyedProcessor,), dict(vars(_CountUntilQuiet)))()
    landing, control, out = str(tmp_path / "in"), str(tmp_path / "control"), str(tmp_path / "out")
    # Times well after the epoch: rows at or before the initial watermark would be late.
    t0 = 1_600_000_000
    first = [(0, 1, 9, 1, "pv", t0), (1, 1, 9, 1, "pv", t0 + 1), (2, 2, 9, 1, "pv", t0 + 50)]
    spark.createDataFrame(first, USER_BEHAVIOR).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(USER_BEHAVIOR).parquet(landing)
    rows = until_end(stream.withColumn("ts", F.timestamp_seconds("ts_s")), control).withWatermark("ts", "0 seconds")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("cnt", T.LongType())])
    # The marker has moved the watermark by then; it belongs to no user.
    counts = keyed_process(rows.where("ts < '9999-01-01'").select("user_id", "ts_s", "ts"), ["user_id"], processor, schema)
    checkpoint = str(tmp_path / "checkpoint")
    run_available(counts, checkpoint, batch_writer(out))
    second = [(3, 1, 9, 1, "pv", t0 + 100)]
    spark.createDataFrame(second, USER_BEHAVIOR).coalesce(1).write.mode("append").parquet(landing)
    run_available(counts, checkpoint, batch_writer(out))
    append_end_marker(spark, control)
    run_available(counts, checkpoint, batch_writer(out))
    got = sorted((r.user_id, r.cnt) for r in read_batches(spark, out).collect())
    assert (1, 2) in got and (2, 1) in got and (1, 1) in got
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_batch_writer_is_idempotent_and_labels_rows(spark, tmp_path):
    from eventide.streaming.runner import batch_writer, read_batches

    out = str(tmp_path / "sink")
    write = batch_writer(out, label="report")
    batch = spark.createDataFrame([(1,), (2,)], "v long")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("v = 2"), 1)
    got = sorted((r.batch_id, r.v, r.label) for r in read_batches(spark, out).collect())
    assert got == [(0, 1, "report"), (0, 2, "report"), (1, 2, "report")]


def test_due_timer_fires_before_new_rows_of_its_key(spark, tmp_path):
    from eventide.sources.tables import USER_BEHAVIOR
    from eventide.streaming.keyed import KeyedProcessor, keyed_process
    from eventide.streaming.runner import batch_writer, read_batches, run_available

    processor = type("Counter", (KeyedProcessor,), dict(vars(_CountUntilQuiet)))()
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    t0 = 1_600_000_000
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("cnt", T.LongType())])
    # The rows of two files are taken one batch each, so that user 1 has new rows in the very
    # batch whose watermark (that of user 2's late time) makes the first timer due.
    batches = [[(0, 1, 9, 1, "pv", t0), (1, 2, 9, 1, "pv", t0 + 500)], [(2, 1, 9, 1, "pv", t0 + 900)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, USER_BEHAVIOR).coalesce(1).write.parquet(f"{landing}/part={i}")
    feed = spark.readStream.schema(USER_BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(f"{landing}/part=*")
    rows = feed.withColumn("ts", F.timestamp_seconds("ts_s")).withWatermark("ts", "0 seconds")
    counts = keyed_process(rows.select("user_id", "ts_s", "ts"), ["user_id"], processor, schema)
    run_available(counts, str(tmp_path / "checkpoint"), batch_writer(out))
    assert (1, 1) in [(r.user_id, r.cnt) for r in read_batches(spark, out).collect()]
    assert (1, 2) not in [(r.user_id, r.cnt) for r in read_batches(spark, out).collect()]


def test_incremental_aggregate_sends_on_full_accumulator_tables(spark):
    from eventide.functions.user import incremental_aggregate

    df = spark.range(0, 600, numPartitions=2).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    total = incremental_aggregate(df, ["k"], lambda: 0, lambda a, r: a + r["v"], lambda a, b: a + b,
                                  lambda a: a, T.LongType(), max_keys=7)
    want = {k: sum(range(k, 600, 50)) for k in range(50)}
    assert {r.k: r.value for r in total.collect()} == want
