"""Streams that answer row by row give the same answers wherever they are cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import traffic
from eventide.streaming import live, ordered, profiles


def rows_of(result):
    """All rows in order; sums of doubles may differ in their last digits."""
    rows = [[round(v, 9) if isinstance(v, float) else v for v in row] for row in result.collect()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("job", [
    ordered.unique_visitors_running_stream, ordered.rolling_aggregates_stream, ordered.sensor_count_sliding_stream,
    profiles.user_profiles_stream,
], ids=lambda job: job.__name__)
def test_cuts_change_nothing(spark, sf_small, job):
    whole, cut = (rows_of(job(spark, sf_small, parts=n)) for n in (1, 5))
    assert whole == cut and whole


def test_patient_visitor_count_equals_the_batch_job(spark, sf_small):
    stream = ordered.unique_visitors_running_stream(spark, sf_small, delay_ms=3 * 86_400_000)
    batch = traffic.unique_visitors_running(spark, sf_small).select(stream.columns)
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_live_windows_close_without_further_input(spark, sf_small):
    from eventide.plans.ingest import sensor_feed_ingest

    totals = sensor_feed_ingest(spark, sf_small).groupBy("id").agg(F.count("*").alias("n"), F.sum("temp").alias("t"))
    want = {r.id: (r.n, r.t) for r in totals.collect()}
    got = {}
    for r in live.sensor_live_windows(spark, sf_small, size_ms=2_000).collect():
        assert r.window_end % 2_000 == 0
        n, t = got.get(r.id, (0, 0.0))
        got[r.id] = n + r.cnt, t + r.cnt * r.avg_temp
    assert got.keys() == want.keys()
    assert all(got[i][0] == n and got[i][1] == pytest.approx(t) for i, (n, t) in want.items())
