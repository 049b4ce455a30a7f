"""The ranking kept current by change rows: every batch corrects the windows that it touches."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import items
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs
from eventide.streaming.changelog import apply_changelog
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.runner import read_batches


def _views(spark, rows):
    """Page views made up for these tests, as (item, second)."""
    return spark.createDataFrame([(i, 1, item, 1, "pv", at) for i, (item, at) in enumerate(rows)], SCHEMAS["user_behavior"])


def test_state_holds_a_view_once(spark, tmp_path, monkeypatch):
    _views(spark, [(i, 1_678_060_800 + i * 7) for i in range(300)]).write.parquet(f"{tmp_path}/user_behavior.parquet")
    run, queries = jobs.run_available, []
    monkeypatch.setattr(jobs, "run_available", lambda *args, **options: queries.append(run(*args, **options)))
    got = jobs.top_items_changelog_stream(spark, str(tmp_path))
    assert sorted(got.collect()) == sorted(items.top_items(spark, str(tmp_path)).collect())
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in queries[0].recentProgress) == 300


def test_later_batches_correct_touched_windows(spark, tmp_path):
    batches = [[(item, 600 * item) for item in range(12)] + [(3, 100)], [(9, 50), (8, 7300)], [(9, 60), (9, 20_000), (1, -5)]]
    panes = KeyedTable(spark, f"{tmp_path}/panes", ["hour", "pane_end", "item_id"],
                       "hour bigint, pane_end bigint, item_id bigint, cnt bigint", partition_by="hour")
    ranks = KeyedTable(spark, f"{tmp_path}/ranks", ["hour", "window_end", "rank"],
                       "hour bigint, window_end bigint, rank bigint, item_id bigint, cnt bigint", partition_by="hour")
    write = jobs._rerank_writer(panes, ranks, f"{tmp_path}/changes", "item_id", 2)
    seen = []
    for number, batch in enumerate(batches):
        seen += batch
        pane_end = (F.floor(F.col("ts_s") / 300) + 1) * 300_000
        counts = _views(spark, seen).groupBy("item_id", pane_end.alias("pane_end")).agg(F.count(F.lit(1)).alias("cnt"))
        new = _views(spark, batch).select("item_id", pane_end.alias("pane_end")).distinct()
        write(counts.join(new, ["item_id", "pane_end"], "left_semi"), number)
        left = apply_changelog(read_batches(spark, f"{tmp_path}/changes").drop("batch_id"))
        want = items.top_items_of(_views(spark, seen), 2).select("window_end", "rank", "item_id", "cnt")
        assert sorted(left.select(want.columns).collect()) == sorted(want.collect())
