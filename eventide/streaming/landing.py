"""Landing a stored feed as files in arrival order, for replay as a stream.

A file stream source turns every new file into (part of) a micro-batch. Writing a
feed's rows in arrival-position ranges, one file per range, replays it as a stream of
several batches in arrival order, which is how restarts and batch boundaries are
exercised against a stored feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import read_table_stream


def arrival_bounds(feed: DataFrame, order_col: str, chunks: int) -> list[tuple[int, int]]:
    """``chunks`` half-open ranges of ``order_col`` that split its span evenly.

    Only the minimum and maximum reach the driver.
    """
    lo, hi = feed.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // chunks))
    return [(lo + i * width, lo + (i + 1) * width) for i in range(chunks)]


def land_chunks(
    feed: DataFrame, order_col: str, bounds: list[tuple[int, int]], landing_dir: str
) -> None:
    """Append the rows of each range of ``order_col`` to ``landing_dir``, range after range."""
    for start, stop in bounds:
        part = feed.where((F.col(order_col) >= start) & (F.col(order_col) < stop))
        part.write.mode("append").parquet(landing_dir)


def stream_in_parts(
    feed: DataFrame, table: str, order_col: str, root: str, parts: int, run: Callable[[DataFrame], object]
) -> None:
    """Let a stored feed arrive in ``parts`` ranges of ``order_col`` and, after each of them, call
    ``run`` with everything that has landed as a stream, as if a stopped job were started again."""
    for part in arrival_bounds(feed, order_col, parts):
        land_chunks(feed, order_col, [part], f"{root}/landing")
        run(read_table_stream(feed.sparkSession, f"{root}/landing", table))
