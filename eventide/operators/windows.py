"""Event-time window assignment and windowed aggregation.

Times are epoch numbers (milliseconds unless a name says otherwise) and windows are
aligned to the epoch: a window of ``size`` starting at ``start`` holds times ``t`` with
``start <= t < start + size``. Results carry the window end in epoch milliseconds.

Sliding windows with a fine slide are the expensive case: ``F.window`` expands every
row once per overlapping window (12, 120 or 720 times for the shop's jobs) before the
partial aggregation. :func:`sliding_window_agg` instead aggregates per slide-sized
*pane* first and only then fans each pane's partial result out to the windows that
contain it ("No Pane, No Gain", Li et al., SIGMOD Record 2005). The fan-out works on
pre-aggregated rows, so the hot keys of a feed no longer multiply their row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import key_by
from eventide.operators.prefix import running_agg


def floor_div(t: Column, width: int) -> Column:
    """``floor(t / width)`` for a positive integer width, exact for negative ``t``."""
    return ((t - F.pmod(t, F.lit(width))) / F.lit(width)).cast("long")


def ceil_div(t: Column, width: int) -> Column:
    return floor_div(t + F.lit(width - 1), width)


def tumbling_end(t: Column, size: int) -> Column:
    """End of the epoch-aligned tumbling window of ``size`` that holds ``t``."""
    return (floor_div(t, size) + 1) * F.lit(size)


# Window indices per bucket of the range-count running sum (about 23 hours of 5 s slides).
RANGE_BUCKET = 1 << 14


def sliding_window_agg(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: int,
    slide: int,
    count_name: str = "cnt",
    sums: dict[str, str] | None = None,
    min_end_col: str | None = None,
    method: str = "panes",
    range_bucket: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Count rows (and optionally sum columns) per key in every sliding window.

    Returns ``keys + [window_end, count_name] + sums`` with one row per key and window
    that holds at least one row. ``sums`` maps an output name to an input column.
    ``min_end_col``, when given, names a column with the smallest window end (epoch ms)
    a row may still enter; its earlier windows refuse it (late data). A null there
    means no limit.

    When ``size`` is a multiple of ``slide`` the aggregation runs per pane, otherwise
    every row is assigned to its windows directly. ``method="ranges"`` (counts only,
    keys never null) turns every pane into one range of window indices and counts
    overlapping ranges with a running sum (:func:`counts_from_ranges`), so the work
    grows with the number of non-empty windows instead of panes times windows per pane.

    With few keys, counts per pane are far fewer than the rows. For keys with almost as
    many values as rows, ``tasks`` sets how many tasks share the work
    (:func:`eventide.operators.keyed.tasks_for`).
    """
    sums = dict(sums or {})
    keys = list(keys)
    t = F.col(time_col)
    if size % slide == 0:
        per_window = size // slide
        pane = floor_div(t, slide)
        lo = F.lit(None).cast("long")
        if min_end_col is not None:
            lo = ceil_div(F.col(min_end_col), slide)
        staged = df.select(
            *keys,
            pane.alias("_pane"),
            lo.alias("_lo"),
            *[F.col(c).alias(f"_s_{name}") for name, c in sums.items()],
        )
        if tasks:
            staged = key_by(staged, [*keys, "_pane"], tasks)
        group = [*keys, "_pane", "_lo"]
        partial = staged.groupBy(*group).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(f"_s_{name}").alias(f"_s_{name}") for name in sums],
        )
        first = F.col("_pane") + 1
        last = F.col("_pane") + per_window
        if min_end_col is not None:
            first = F.greatest(first, F.coalesce(F.col("_lo"), first))
            partial = partial.where(first <= last)
        if method == "ranges" and not sums:
            ranges = partial.select(*keys, first.alias("_a"), last.alias("_b"), "_n")
            out = counts_from_ranges(ranges, keys, count_name, range_bucket or RANGE_BUCKET, tasks)
            return out.select(
                *keys, (F.col("_k") * F.lit(slide)).alias("window_end"), count_name
            )
        fanned = partial.select(
            *keys,
            F.explode(F.sequence(first, last)).alias("_k"),
            "_n",
            *[f"_s_{name}" for name in sums],
        )
        out = fanned.groupBy(*keys, "_k").agg(
            F.sum("_n").alias(count_name),
            *[F.sum(f"_s_{name}").alias(name) for name in sums],
        )
        return out.select(
            *keys,
            (F.col("_k") * F.lit(slide)).alias("window_end"),
            F.col(count_name).cast("long").alias(count_name),
            *sums,
        )

    first = floor_div(t - F.lit(size), slide) + 1
    last = floor_div(t, slide)
    if min_end_col is not None:
        first = F.greatest(first, F.coalesce(ceil_div(F.col(min_end_col) - size, slide), first))
    rows = df.select(
        *keys,
        first.alias("_a"),
        last.alias("_b"),
        *[F.col(c).alias(f"_s_{name}") for name, c in sums.items()],
    )
    fanned = rows.where(F.col("_a") <= F.col("_b")).select(
        *keys,
        F.explode(F.sequence("_a", "_b")).alias("_k"),
        *[f"_s_{name}" for name in sums],
    )
    out = fanned.groupBy(*keys, "_k").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.sum(f"_s_{name}").alias(name) for name in sums],
    )
    return out.select(
        *keys,
        (F.col("_k") * F.lit(slide) + F.lit(size)).alias("window_end"),
        F.col(count_name).cast("long").alias(count_name),
        *sums,
    )


def counts_from_ranges(
    ranges: DataFrame, keys: Sequence[str], count_name: str = "cnt", bucket_width: int = RANGE_BUCKET,
    tasks: int | None = None,
) -> DataFrame:
    """Per key and integer index ``_k``, the total weight ``_n`` of the ranges
    ``[_a, _b]`` that cover it; only indices with a positive total are returned.

    Each range becomes two change points (``+_n`` at ``_a``, ``-_n`` after ``_b``); a
    running sum over the change points of a key gives the total on every stretch up to
    the next change point, which is then expanded to its indices. The running sum is
    split by buckets of the index (carried between buckets through a small table), so a
    key with very many ranges is spread over many tasks. Keys must not be null. ``tasks`` is
    the number of tasks, by default the session's.
    """
    keys = list(keys)
    change = F.explode(
        F.array(
            F.struct(F.col("_a").alias("k"), F.col("_n").alias("d")),
            F.struct((F.col("_b") + 1).alias("k"), (-F.col("_n")).alias("d")),
        )
    )
    deltas = ranges.select(*keys, change.alias("_e")).select(
        *keys, F.col("_e.k").alias("_k"), F.col("_e.d").alias("_d")
    )
    deltas = deltas.withColumn("_bk", floor_div(F.col("_k"), bucket_width))
    points = (
        key_by(deltas, [*keys, "_bk"], tasks).groupBy(*keys, "_bk", "_k").agg(F.sum("_d").alias("_d"))
    )
    per_bucket = points.groupBy(*keys, "_bk").agg(
        F.sum("_d").alias("_bt"), F.min("_k").alias("_bmin")
    )
    if tasks:
        per_bucket = key_by(per_bucket, keys, tasks)
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    carry = per_bucket.select(
        *keys,
        "_bk",
        F.sum("_bt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.lead("_bmin").over(by_bucket).alias("_next_bmin"),
    )
    joined = points.join(carry, [*keys, "_bk"], "left")
    inside = Window.partitionBy(*keys, "_bk").orderBy("_k")
    total = F.coalesce(F.col("_carry"), F.lit(0)) + F.sum("_d").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    following = F.coalesce(F.lead("_k").over(inside), F.col("_next_bmin"))
    live = joined.select(*keys, "_k", total.alias("_c"), following.alias("_next")).where(
        F.col("_c") > 0
    )
    expanded = live.select(
        *keys, F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_w"), "_c"
    )
    return expanded.select(*keys, F.col("_w").alias("_k"), F.col("_c").cast("long").alias(count_name))


def tumbling_window_agg(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Group rows per key and epoch-aligned tumbling window; ``window_end`` in ms."""
    return df.groupBy(*keys, tumbling_end(F.col(time_col), size).alias("window_end")).agg(*aggs)


def session_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    per_time: dict[str, Column],
    aggs: Sequence[Column],
    bucket_width: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per key, sessions of rows whose consecutive times are at most ``gap`` apart.

    Rows are first reduced to one per key and time, with the aggregates ``per_time``;
    ``aggs`` combine those per session. Returns ``keys + [session_start, session_end] +
    aggs`` where ``session_start`` is the first time and ``session_end`` the last time plus
    ``gap`` (same unit as ``time_col``). A gap larger than ``gap`` starts a new session.

    A time starts a session when the latest earlier time of its key is missing or more
    than ``gap`` before it; its session is the latest start at or before it. Both are
    running maxima over distinct times, so the order of equal times cannot matter. They are
    computed per ``bucket_width`` slice of time (see
    :func:`eventide.operators.prefix.running_agg`), so a busy key is spread over many
    tasks instead of being sorted in one. ``tasks``, for keys that are never null, sets how many
    tasks share these slices (:func:`eventide.operators.keyed.tasks_for`).
    """
    keys = list(keys)
    t = F.col(time_col)
    bucket = floor_div(t, bucket_width) if bucket_width else None
    group = [*keys, time_col]
    if tasks and bucket_width:
        df, bucket = key_by(df.withColumn("_slice", bucket), [*keys, "_slice"], tasks), F.col("_slice")
        group.append("_slice")
    else:
        tasks = None
    times = df.groupBy(*group).agg(*(v.alias(k) for k, v in per_time.items()))
    prev = running_agg(times, keys, [time_col], t, "max", "_prev", inclusive=False, bucket=bucket, tasks=tasks)
    marked = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (t - F.col("_prev") > F.lit(gap)), t)
    )
    tagged = running_agg(
        marked, keys, [time_col], F.col("_start"), "max", "session_start", bucket=bucket, tasks=tasks
    )
    if tasks:
        tagged = key_by(tagged, [*keys, "session_start"], tasks)
    return tagged.groupBy(*keys, "session_start").agg(
        (F.max(time_col) + F.lit(gap)).alias("session_end"), *aggs
    )
