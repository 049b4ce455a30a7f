"""Behaviour jobs over a feed with rows from broken clocks and from later centuries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import items, journeys, relational, replay, traffic, user_functions
from eventide.sources.tables import MARKETING_EVENTS, USER_BEHAVIOR
from eventide.streaming import jobs

T0 = 1_678_060_800
FUTURE = 10_413_792_000  # 2300-01-01
BROKEN = [9_000_000_000_000_000_000, -9_000_000_000_000_000_000, 9_223_372_036_854_775_807]
# With a null in item_id or user_id no value can stand for the end of the input.
ROWS = [
    (1, 1, 10, 1, "pv", T0), (2, 2, 10, 1, "pv", T0 + 5), (3, 1, 11, 1, "buy", T0 + 9),
    *[(4 + i, 3, 12, 1, "pv", ts) for i, ts in enumerate(BROKEN)],
    (8, -1, -(2**63), 1, "pv", T0 + 30), (9, 5, 13, 2, "pv", FUTURE), (10, 2, 10, 1, "pv", T0 + 60),
]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extreme"))
    spark.createDataFrame(ROWS, USER_BEHAVIOR).coalesce(1).write.parquet(f"{root}/user_behavior.parquet")
    spark.createDataFrame(
        [(r[1], "CLICK", "wechat", r[5] if r[5] in BROKEN else r[5] * 1000) for r in ROWS], MARKETING_EVENTS
    ).coalesce(1).write.parquet(f"{root}/marketing_events.parquet")
    return root


HOURLY_VIEWS = {(T0 // 3600 + 1) * 3_600_000: 4, (FUTURE // 3600 + 1) * 3_600_000: 1}


@pytest.mark.parametrize("job", [
    traffic.page_views_hourly, traffic.page_views_hourly_salted, jobs.page_views_hourly_stream,
], ids=lambda job: job.__name__)
def test_hours_of_all_centuries_are_counted(spark, feeds, job):
    assert {r.window_end: r.pv for r in job(spark, feeds).collect()} == HOURLY_VIEWS


@pytest.mark.parametrize("job", [
    traffic.unique_visitors_hourly, traffic.unique_visitors_bitmap, traffic.unique_visitors_approx,
    jobs.unique_visitors_stream, jobs.uv_count_upsert, jobs.resume_uv_upsert,
], ids=lambda job: job.__name__)
def test_visitors_of_all_centuries_are_counted(spark, feeds, job):
    rows = [tuple(r)[:2] for r in job(spark, feeds).collect()]
    assert dict(rows) == {end: {4: 3, 1: 1}[n] for end, n in HOURLY_VIEWS.items()}


@pytest.mark.parametrize("job", [
    jobs.top_items_stream, jobs.top_items_changelog_stream, relational.top_items_sql, relational.top_items_table,
    user_functions.user_keyed_process,
], ids=lambda job: job.__name__)
def test_rankings_equal_the_batch_job(spark, feeds, job):
    want = items.top_items(spark, feeds)
    got = job(spark, feeds)
    got = got.withColumnRenamed("row_num", "rank").select(want.columns)
    assert {r.item_id for r in want.collect()} == {10, 13, -(2**63)}
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sessions_equal_the_batch_job(spark, feeds):
    want = sorted(tuple(r) for r in items.user_sessions(spark, feeds).collect())
    assert sorted(tuple(r) for r in jobs.user_sessions_stream(spark, feeds).collect()) == want and len(want) == 4


def test_marketing_stream_counts_all_centuries(spark, feeds):
    counts = jobs.marketing_by_channel_stream(spark, feeds)
    last = counts.agg(F.max("window_end")).first()[0]
    assert last == (FUTURE + 3600) * 1000
    assert counts.agg(F.sum("cnt")).first()[0] == 720 * (len(ROWS) - len(BROKEN))


@pytest.mark.parametrize("job", [
    traffic.unique_visitors_running, traffic.hourly_traffic_summary, traffic.behavior_funnel_hourly,
    traffic.category_conversion_daily, traffic.page_views_hourly_report, replay.watermark_replay,
    replay.top_items_replay, items.behavior_rowtime_view, items.top_items_daily, items.top_categories,
    journeys.cart_to_purchase, journeys.visitor_retention, jobs.resume_top_items, jobs.top_items_stream_refusing,
    user_functions.user_window_function,
], ids=lambda job: job.__name__)
def test_broken_clocks_stop_no_job(spark, feeds, job):
    job(spark, feeds).write.format("noop").mode("overwrite").save()
