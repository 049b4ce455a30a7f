"""Event-time watermarks and late-data rules, replayed over a feed in arrival order.

A streaming job with bounded disorder ``d`` holds, before each record, the watermark
``wm = (largest event time seen so far) - d``. A window ``[start, end)`` fires once
``wm >= end - 1``; with allowed lateness ``L`` it still takes a record while
``end - 1 + L > wm``. A record that every one of its windows refuses goes to the late
side output (or is dropped silently by jobs without one).

In batch the same outcome is computed from an explicit arrival-order column: the
watermark before each row is a running maximum over all earlier rows, split by
buckets of the arrival position so that it runs on many tasks
(:func:`eventide.operators.prefix.running_agg`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import line_bucket, running_agg

ARRIVAL_BUCKET = 1 << 20


def watermark_before(
    df: DataFrame,
    order_col: str,
    event_ms_col: str,
    delay_ms: int,
    out: str = "wm",
    bucket_width: int = ARRIVAL_BUCKET,
) -> DataFrame:
    """Add ``out``: the largest ``event_ms_col`` of all rows earlier in ``order_col``,
    minus ``delay_ms``; null before the first row with an event time. Rows without an
    event time never move it."""
    with_max = running_agg(
        df,
        [],
        [order_col],
        F.col(event_ms_col),
        "max",
        "_wm_max",
        inclusive=False,
        bucket=line_bucket(order_col, bucket_width),
    )
    return with_max.withColumn(out, F.col("_wm_max") - F.lit(delay_ms)).drop("_wm_max")


def min_accepted_end(wm: Column, lateness_ms: int) -> Column:
    """Smallest window end (ms) still accepting a row under watermark ``wm``: a window
    takes it while ``end - 1 + lateness > wm``. Null (no limit) when ``wm`` is null."""
    return wm + F.lit(2 - lateness_ms)


def sliding_window_ends(event_ms: Column, size_ms: int, slide_ms: int) -> tuple[Column, Column]:
    """Ends of the earliest and the latest sliding window holding ``event_ms``."""
    from eventide.operators.windows import floor_div

    last = floor_div(event_ms, slide_ms) * F.lit(slide_ms) + F.lit(size_ms)
    first = (floor_div(event_ms - F.lit(size_ms), slide_ms) + 1) * F.lit(slide_ms) + F.lit(size_ms)
    return first, last


def lateness_class(
    event_ms: Column, wm: Column, size_ms: int, slide_ms: int, lateness_ms: int
) -> Column:
    """'on_time' when none of the row's windows has fired, 'late' when some fired but
    the latest still accepts it, 'side_output' when all refuse it."""
    first, last = sliding_window_ends(event_ms, size_ms, slide_ms)
    return (
        F.when(wm.isNull() | (wm < first - 1), F.lit("on_time"))
        .when(last - 1 + F.lit(lateness_ms) > wm, F.lit("late"))
        .otherwise(F.lit("side_output"))
    )
