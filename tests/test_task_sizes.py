"""Large feeds get more tasks, so that one task's memory does not grow with the feed."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed
from eventide.plans import items, relational, replay, traffic
from eventide.plans.user_functions import TopItemsPerWindow
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs, live, runner, shopping
from eventide.streaming.keyed_table import KeyedTable


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """1,000 behaviour rows made up for these tests, nearly all with an item of their own."""
    base = str(tmp_path_factory.mktemp("feed"))
    rows = [(i, i % 90, i % 900, 1, "pv", 1_678_060_800 + i * 7) for i in range(1000)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(f"{base}/user_behavior.parquet")
    return base


@pytest.mark.parametrize("query", [
    items.item_view_counts,
    items.top_items,
    items.window_report_text,
    items.user_sessions,
    relational.top_items_table,
    replay.top_items_replay,
    traffic.hourly_traffic_summary,
], ids=lambda query: query.__name__)
def test_tasks_follow_the_feed(spark, feed, monkeypatch, query):
    expected = sorted(query(spark, feed).collect())
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 20)
    result = query(spark, feed)
    assert ", 50), REPARTITION_BY_NUM" in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(result.collect()) == expected


@pytest.mark.parametrize("query", [
    jobs.top_items_changelog_stream,
    jobs.uv_count_upsert,
    jobs.top_items_stream,
    jobs.resume_top_items,
    jobs.resume_uv_upsert,
], ids=lambda query: query.__name__)
def test_state_partitions_follow_the_feed(spark, feed, monkeypatch, query):
    parts = runner.state_partitions_for(spark) + 3
    monkeypatch.setattr(runner, "ROWS_PER_STATE_TASK", -(-1000 // parts))
    assert query(spark, feed).count() > 0
    root = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/eventide/{query.__name__}-*"))
    assert len(glob.glob(f"{root}/checkpoint/state/0/[0-9]*")) == runner.state_partitions_for(
        spark, spark.read.parquet(f"{feed}/user_behavior.parquet"))


@pytest.mark.parametrize("query", [
    jobs.top_items_changelog_stream,
    jobs.top_items_stream,
    jobs.resume_top_items,
    jobs.resume_uv_upsert,
], ids=lambda query: query.__name__)
def test_rows_are_dealt_before_they_are_counted(spark, feed, monkeypatch, query):
    class Started(Exception):
        pass

    def start(stream, *args, **options):
        raise Started(stream._jdf.queryExecution().analyzed().toString())

    monkeypatch.setattr(jobs, "run_available", start)
    with pytest.raises(Started) as started:
        query(spark, feed)
    assert re.search(r"Aggregate .*\n\W*RepartitionByExpression", str(started.value))


def test_a_restarted_stream_deals_rows_to_as_many_tasks(spark, feed, monkeypatch):
    plans, run = [], jobs.run_available

    def noted(*args, **options):
        plans.append(run(*args, **options)._jsq.explainInternal(False))

    parts = runner.state_partitions_for(spark) + 3
    monkeypatch.setattr(runner, "ROWS_PER_STATE_TASK", -(-1000 // parts))
    parts = runner.state_partitions_for(spark, spark.read.parquet(f"{feed}/user_behavior.parquet"))
    monkeypatch.setattr(jobs, "run_available", noted)
    jobs.resume_top_items(spark, feed)
    assert [re.findall(r", (\d+)\), REPARTITION_BY_COL", plan) for plan in plans] == [[str(parts)]] * 3


def test_sessions_are_found_in_one_shuffle_by_user(spark, feed, monkeypatch):
    plans, upsert = [], KeyedTable.upsert

    def noted(table, rows, *args, **options):
        if table.keys == ["user_id", "start_s"]:
            plans.append(rows._jdf.queryExecution().analyzed().toString())
        upsert(table, rows, *args, **options)

    monkeypatch.setattr(KeyedTable, "upsert", noted)
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 20)
    shopping.shopping_sessions_stream(spark, feed, parts=1)
    plan, = plans
    assert plan.count("Join ") == 1
    assert re.search(r"RepartitionByExpression \[user_id#\d+L?\], 50", plan)


class _State:
    """Timers and list state of one key, kept in memory."""

    def __init__(self):
        self.timers, self.entries = set(), []

    def getListState(self, name, schema):
        return self

    def registerTimer(self, at):
        self.timers.add(at)

    def appendValue(self, entry):
        self.entries.append(entry)

    def get(self):
        return iter(self.entries)

    def clear(self):
        self.entries = []

    def getCurrentWatermarkInMs(self):
        return 0


class _Timer:
    def __init__(self, at):
        self.at = at

    def getExpiryTimeInMs(self):
        return self.at


def test_keyed_ranking_stores_a_view_once():
    import pandas as pd

    state, logic = _State(), TopItemsPerWindow(3_600_000, 300_000, 2)
    logic.init(state)
    views = pd.DataFrame({"pane": [12, 12, 12, 14, 3], "item_id": [7, 7, 5, 6, 9]})
    assert list(logic.handleInputRows((1, 0), iter([views]), state)) == []
    assert sum(len(items) for _, items in state.entries) == 5 * 8
    reported = {at // 300_000: next(logic.handleExpiredTimer((1, 0), state, _Timer(at))).values.tolist() for at in sorted(state.timers)}
    assert reported[13] == [[13 * 300_000, 7, 2], [13 * 300_000, 5, 1]]
    assert reported[15] == [[15 * 300_000, 7, 2], [15 * 300_000, 5, 1]]
    assert reported[12] == [[12 * 300_000, 9, 1]]
    assert state.entries == []


def test_live_windows_take_small_files_together(spark, tmp_path):
    # Readings made up for this test, in twelve files.
    rows = spark.range(0, 24, 1, 12).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.concat(F.lit("s1,1678060800,"), "id"), "UTF-8").alias("value"),
        F.lit("sensor").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(1_678_060_800)).alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.write.parquet(f"{tmp_path}/sensor_feed.parquet")
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/eventide/live-windows-*"))
    assert live.sensor_live_windows(spark, str(tmp_path), 1000).agg(F.sum("cnt")).first()[0] == 24
    root, = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/eventide/live-windows-*")) - before
    assert len(glob.glob(f"{root}/checkpoint/sources/0/[0-9]*")) == 1
