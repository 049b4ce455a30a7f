"""Every job compared with DuckDB SQL that states the same result, on the test tables."""

from __future__ import annotations

import os

import pytest

from eventide.plans import (
    ingest,
    items,
    journeys,
    marketing,
    pages,
    relational,
    replay,
    sensors,
    students,
    text,
    traffic,
    user_functions,
    visits,
)
from eventide.streaming import jobs as stream_jobs
from eventide.streaming import feeds, ordered, profiles, shopping
from tests.oracle import assert_same_rows

BATCH = [
    (ingest.behavior_csv_ingest, ingest.BEHAVIOR_CSV_INGEST_SQL),
    (ingest.behavior_csv_rejects, ingest.BEHAVIOR_CSV_REJECTS_SQL),
    (ingest.sensor_feed_decode, ingest.SENSOR_FEED_DECODE_SQL),
    (ingest.sensor_feed_ingest, ingest.SENSOR_FEED_INGEST_SQL),
    (ingest.sensor_feed_rejects, ingest.SENSOR_FEED_REJECTS_SQL),
    (ingest.access_log_ingest, ingest.ACCESS_LOG_INGEST_SQL),
    (ingest.access_log_rejects, ingest.ACCESS_LOG_REJECTS_SQL),
    (text.text_line_scan, text.TEXT_LINE_SCAN_SQL),
    (text.tokens, text.TOKENS_SQL),
    (text.first_token, text.FIRST_TOKEN_SQL),
    (text.drop_scala_lines, text.DROP_SCALA_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (pages.page_view_counts, pages.PAGE_VIEW_COUNTS_SQL),
    (pages.top_pages, pages.TOP_PAGES_SQL),
    (pages.page_views_replay, pages.PAGE_VIEWS_REPLAY_SQL),
    (pages.top_pages_late, pages.TOP_PAGES_LATE_SQL),
    (pages.access_lateness_classes, pages.ACCESS_LATENESS_CLASSES_SQL),
    (pages.late_side_output, pages.LATE_SIDE_OUTPUT_SQL),
    (replay.watermark_replay, replay.WATERMARK_REPLAY_SQL),
    (replay.top_items_replay, replay.TOP_ITEMS_REPLAY_SQL),
    (students.student_key_by, students.STUDENT_KEY_BY_SQL),
    (students.rolling_max, students.ROLLING_MAX_SQL),
    (students.rolling_min, students.ROLLING_MIN_SQL),
    (students.rolling_sum, students.ROLLING_SUM_SQL),
    (students.rolling_max_by, students.ROLLING_MAX_BY_SQL),
    (students.rolling_min_by, students.ROLLING_MIN_BY_SQL),
    (students.rolling_reduce, students.ROLLING_REDUCE_SQL),
    (sensors.sensor_window_stats, sensors.SENSOR_WINDOW_STATS_SQL),
    (sensors.sensor_window_changelog, sensors.SENSOR_WINDOW_CHANGELOG_SQL),
    (sensors.sensor_sliding_stats, sensors.SENSOR_SLIDING_STATS_SQL),
    (sensors.sensor_session_stats, sensors.SENSOR_SESSION_STATS_SQL),
    (sensors.sensor_proctime_windows, sensors.SENSOR_PROCTIME_WINDOWS_SQL),
    (sensors.sensor_proctime_sliding, sensors.SENSOR_PROCTIME_SLIDING_SQL),
    (sensors.sensor_proctime_sessions, sensors.SENSOR_PROCTIME_SESSIONS_SQL),
    (journeys.purchase_attribution, journeys.PURCHASE_ATTRIBUTION_SQL),
    (journeys.cart_to_purchase, journeys.CART_TO_PURCHASE_SQL),
    (journeys.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (sensors.sensor_count_tumbling, sensors.SENSOR_COUNT_TUMBLING_SQL),
    (sensors.sensor_count_sliding, sensors.SENSOR_COUNT_SLIDING_SQL),
    (items.top_items, items.TOP_ITEMS_SQL),
    (items.item_view_counts, items.ITEM_VIEW_COUNTS_SQL),
    (items.top_items_daily, items.TOP_ITEMS_DAILY_SQL),
    (items.top_items_from_csv, items.TOP_ITEMS_FROM_CSV_SQL),
    (items.window_report_text, items.WINDOW_REPORT_TEXT_SQL),
    (items.behavior_rowtime_view, items.BEHAVIOR_ROWTIME_VIEW_SQL),
    (items.behavior_union, items.BEHAVIOR_UNION_SQL),
    (items.user_sessions, items.USER_SESSIONS_SQL),
    (relational.top_items_table, relational.TOP_ITEMS_TABLE_SQL),
    (relational.top_items_sql, relational.TOP_ITEMS_SQL_SQL),
    (traffic.page_views_hourly, traffic.PAGE_VIEWS_HOURLY_SQL),
    (traffic.page_views_hourly_salted, traffic.PAGE_VIEWS_HOURLY_SQL),
    (traffic.unique_visitors_hourly, traffic.UNIQUE_VISITORS_HOURLY_SQL),
    (traffic.unique_visitors_bitmap, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (traffic.unique_visitors_running, traffic.UNIQUE_VISITORS_RUNNING_SQL),
    (traffic.hourly_traffic_summary, traffic.HOURLY_TRAFFIC_SUMMARY_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (items.top_categories, items.TOP_CATEGORIES_SQL),
    (traffic.page_views_hourly_report, traffic.PAGE_VIEWS_HOURLY_REPORT_SQL),
    (pages.top_pages_report, pages.TOP_PAGES_REPORT_SQL),
    (traffic.behavior_funnel_hourly, traffic.BEHAVIOR_FUNNEL_HOURLY_SQL),
    (traffic.category_conversion_daily, traffic.CATEGORY_CONVERSION_DAILY_SQL),
    (user_functions.user_scalar_function, user_functions.USER_SCALAR_FUNCTION_SQL),
    (user_functions.user_fold_per_key, students.ROLLING_REDUCE_SQL),
    (user_functions.user_incremental_aggregate, user_functions.USER_INCREMENTAL_AGGREGATE_SQL),
    (user_functions.user_window_function, user_functions.USER_WINDOW_FUNCTION_SQL),
    (user_functions.user_function_lifecycle, user_functions.USER_FUNCTION_LIFECYCLE_SQL),
    (visits.viewed_next, visits.VIEWED_NEXT_SQL),
    (visits.channel_install_funnel, visits.CHANNEL_INSTALL_FUNNEL_SQL),
    (visits.landing_pages, visits.LANDING_PAGES_SQL),
    (visits.peak_concurrent_visitors, visits.PEAK_CONCURRENT_VISITORS_SQL),
]

STREAMS = [
    (stream_jobs.top_items_stream, items.TOP_ITEMS_SQL),
    (stream_jobs.page_views_hourly_stream, traffic.PAGE_VIEWS_HOURLY_SQL),
    (stream_jobs.unique_visitors_stream, traffic.UNIQUE_VISITORS_HOURLY_SQL),
    (stream_jobs.marketing_by_channel_stream, marketing.MARKETING_BY_CHANNEL_SQL),
    (stream_jobs.top_pages_stream, pages.TOP_PAGES_SQL),
    (stream_jobs.top_pages_stream_refusing, pages.TOP_PAGES_LATE_SQL),
    (stream_jobs.page_views_late_stream, pages.LATE_SIDE_OUTPUT_SQL),
    (stream_jobs.top_items_stream_refusing, replay.TOP_ITEMS_REPLAY_SQL),
    (stream_jobs.word_count_stream, text.WORD_COUNT_SQL),
    (stream_jobs.sensor_stats_stream, sensors.SENSOR_WINDOW_STATS_SQL),
    (stream_jobs.uv_count_upsert, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (stream_jobs.top_items_changelog_stream, items.TOP_ITEMS_SQL),
    (stream_jobs.resume_top_items, items.TOP_ITEMS_SQL),
    (stream_jobs.resume_uv_upsert, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (user_functions.user_keyed_process, items.TOP_ITEMS_SQL),
    (stream_jobs.sensor_count_tumbling_stream, sensors.SENSOR_COUNT_TUMBLING_SQL),
    (stream_jobs.user_sessions_stream, items.USER_SESSIONS_SQL),
    (profiles.user_profiles_stream, profiles.USER_PROFILES_SQL),
    (ordered.unique_visitors_running_stream, ordered.UNIQUE_VISITORS_RUNNING_STREAM_SQL),
    (ordered.rolling_aggregates_stream, ordered.ROLLING_AGGREGATES_STREAM_SQL),
    (ordered.sensor_count_sliding_stream, sensors.SENSOR_COUNT_SLIDING_SQL),
    (shopping.shopping_sessions_stream, shopping.SHOPPING_SESSIONS_SQL),
    (shopping.cart_reminders_stream, shopping.CART_REMINDERS_SQL),
    (feeds.top_items_two_feeds_stream, feeds.TOP_ITEMS_TWO_FEEDS_SQL),
]


def _name(pair):
    return pair[0].__name__


@pytest.mark.parametrize("job, sql", BATCH, ids=[_name(p) for p in BATCH])
def test_batch_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job, sql", BATCH, ids=[_name(p) for p in BATCH])
def test_batch_job_matches_sql_on_dirty_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with nulls and repeated rows next to the scale folders")
    if job in (marketing.marketing_by_channel, pages.page_view_counts, pages.page_views_replay):
        pytest.skip("covered at the small scale; the dirty copy is ten times larger")
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job, sql", STREAMS, ids=[_name(p) for p in STREAMS])
def test_stream_final_output_matches_batch_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)
