"""Keyed tables: upserts, removals, merges that stop half-way, repeated batches."""

from __future__ import annotations

import os

from eventide.streaming.keyed_table import KeyedTable


def _rows(table, **options):
    return {r.k: r.v for r in table.read(**options).collect()}


def test_hundred_batches_leave_few_runs(spark, tmp_path):
    path, want = str(tmp_path / "t"), {}
    for batch in range(100):
        # A new object for each batch, as after a restart; the last ones delete what they replace.
        if batch < 40 or batch == 40:
            table = KeyedTable(spark, path, ["k"], "k bigint, v string")
        new = {batch % 7: f"a{batch}", batch: f"b{batch}"}
        gone = [] if batch % 10 else [batch - 5]
        table.upsert(spark.createDataFrame(list(new.items()), "k bigint, v string").coalesce(1), batch,
                     spark.createDataFrame([(g,) for g in gone], "k bigint") if gone else None)
        want.update(new)
        for g in gone:
            want.pop(g, None)
    assert _rows(table) == want
    runs = table.runs()
    assert len(runs) <= 12 and runs[0][0] == 0 and runs[-1][1] == 99
    assert all(b + 1 == a for (_, b), (a, _) in zip(runs, runs[1:]))


def test_stop_during_a_merge_and_repeated_batch(spark, tmp_path):
    path = str(tmp_path / "t")
    table = KeyedTable(spark, path, ["k"], "k bigint, v string", fanout=2)
    for batch, v in enumerate("ab"):
        table.upsert(spark.createDataFrame([(1, v), (batch + 10, v)], "k bigint, v string"), batch)
    before = _rows(table)
    table.compact(2)
    assert _rows(table) == before and table.runs() == [(0, 1)]
    # The merge as it would look when stopped before its end.
    os.remove(f"{path}/from=0-to=1/_SUCCESS")
    assert _rows(table) == before and table.runs() == [(0, 0), (1, 1)]
    again = KeyedTable(spark, path, ["k"], "k bigint, v string", fanout=2)
    for _ in range(2):
        again.upsert(spark.createDataFrame([(1, "c")], "k bigint, v string"), 2)
    assert _rows(again) == {**before, 1: "c"} and _rows(again, before=2) == before
    assert again.runs() == [(0, 1), (2, 2)]


def test_partitions_and_empty_tables(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["hour", "k"], "hour bigint, k string, v bigint", partition_by="hour")
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([(1, "a", 1), (2, None, 2)], "hour bigint, k string, v bigint"), 0)
    table.upsert(spark.createDataFrame([], "hour bigint, k string, v bigint"), 1)
    table.upsert(spark.createDataFrame([(2, None, 3)], "hour bigint, k string, v bigint"), 2)
    assert sorted(tuple(r) for r in table.read(only=[2]).collect()) == [(2, None, 3)]
    assert table.read().count() == 2
