"""Sliding-window counts on a stream, kept as panes instead of overlapping windows.

A one-hour window sliding by five seconds puts every event into 720 windows; Spark's
streaming ``window()`` would keep 720 state rows per key and event time. Here the
stream keeps one count per key and *pane* (a slide-long tumbling window), emitted in
append mode once the watermark passes the pane. Every micro-batch then:

1. appends its closed panes to a pane table (partitioned by hour of the pane end),
2. raises the high-water mark ``M`` to the largest pane end closed so far, and
3. emits every window whose end lies in ``(M_before, M]``, summing the panes of its
   last hour from the pane table.

Panes close in watermark order and ``M`` never exceeds the watermark, so a window with
end ``<= M`` has all its panes closed: each window is emitted exactly once, complete.
State is one row per open pane and key, and each batch reads back only the panes of
the hour before ``M``.

At the end of a bounded input two markers are appended: one far in the future, under
a key of its own, and a second later still. The second closes the first's pane, which
moves ``M`` past every real window; the marker key is never emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.keyed import key_by, tasks_for
from eventide.operators.windows import floor_div
from eventide.streaming.runner import computed_once

HOUR_MS = 3_600_000


def pane_counts_job(
    stream: DataFrame, keys: Sequence[str], ts_col: str, slide_ms: int, delay_ms: int, many_keys: bool = False
) -> DataFrame:
    """Counts per key and pane, appended when the watermark passes the pane.

    With ``many_keys``, counting before the shuffle would hold almost every row of a part of the input in memory.
    The rows are then dealt to the state partitions first."""
    rows = stream.withWatermark(ts_col, f"{delay_ms} milliseconds").withColumn(
        "window", F.window(ts_col, f"{slide_ms} milliseconds"))
    if many_keys:
        rows = key_by(rows, [*keys, "window"])
    counts = rows.groupBy(*keys, "window").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.unix_millis(F.col("window.end")).alias("pane_end"), "cnt")


def pane_window_writer(
    panes_out: str,
    progress_out: str,
    windows_out: str,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    panes_table_schema: str,
    exclude: F.Column | None = None,
    transform=None,
    many_keys: bool = False,
):
    """``foreachBatch`` function turning closed panes into closed sliding windows.

    ``transform``, when given, maps the DataFrame of windows closing in a batch
    (``keys, window_end, cnt``) to the rows written, for example a top-N per window:
    every window in it is complete, so per-window results are final. ``many_keys`` deals the
    panes to tasks by key before they are fanned out, as many as their number needs."""
    keys = list(keys)
    per_window = size_ms // slide_ms
    panes_schema = panes_table_schema
    hour_span = -(-size_ms // HOUR_MS) + 1

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("hour", floor_div(F.col("pane_end"), HOUR_MS)).write.mode(
            "overwrite"
        ).partitionBy("hour").parquet(f"{panes_out}/batch_id={batch_id}")
        # The mark never falls, so the folder of the batch before holds the largest so far.
        before = spark.read.schema("high_water bigint").parquet(f"{progress_out}/batch_id={batch_id - 1}")
        m_before = before.agg(F.max("high_water")).first()[0]
        m_now = batch.agg(F.max("pane_end")).first()[0]
        if m_before is not None and (m_now is None or m_now < m_before):
            m_now = m_before
        spark.createDataFrame([(m_now,)], "high_water bigint").write.mode("overwrite").parquet(
            f"{progress_out}/batch_id={batch_id}"
        )
        if m_now is None or (m_before is not None and m_now <= m_before):
            return
        lo = m_before if m_before is not None else None
        panes = spark.read.schema(panes_schema).parquet(panes_out).where(
            F.col("batch_id") <= batch_id
        )
        if lo is not None:
            first_hour = (lo - size_ms) // HOUR_MS
            panes = panes.where(F.col("hour") >= first_hour - hour_span).where(
                F.col("pane_end") > F.lit(lo - size_ms)
            )
        if exclude is not None:
            panes = panes.where(~exclude)
        if many_keys:
            panes = key_by(panes, keys, tasks_for(panes))
        # Only the windows closing now: ends in (lo, m_now] that also hold the pane.
        k = (F.col("pane_end") / F.lit(slide_ms)).cast("long")
        first = k if lo is None else F.greatest(k, F.lit(lo // slide_ms + 1))
        last = F.least(k + F.lit(per_window - 1), F.lit(m_now // slide_ms))
        fanned = panes.where(first <= last).select(
            *keys, F.explode(F.sequence(first, last)).alias("_k"), "cnt"
        ).withColumn("window_end", F.col("_k") * F.lit(slide_ms))
        windows = fanned.groupBy(*keys, "window_end").agg(F.sum("cnt").cast("long").alias("cnt"))
        if transform is not None:
            windows = transform(windows)
        windows.write.mode("overwrite").parquet(f"{windows_out}/batch_id={batch_id}")

    return computed_once(write)
