"""App promotion counts per channel and behaviour in one-hour windows sliding by 5 s.

Each event lies in 720 windows. Events are counted per five-second pane first; every
pane then covers a range of 720 window indices, and overlapping ranges are counted
with a running sum over their change points, so the work grows with the number of
non-empty windows rather than with 720 times the number of panes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_window_agg
from eventide.sources.tables import read_table

WINDOW_MS = 3_600_000
SLIDE_MS = 5_000
EXCLUDED_BEHAVIOR = "UNINSTALL"


def promotion_events(events: DataFrame) -> DataFrame:
    """Events with channel, behaviour and time, other than uninstalls (exact match)."""
    return events.where(
        F.col("behavior").isNotNull()
        & F.col("channel").isNotNull()
        & F.col("ts_ms").isNotNull()
        & (F.col("behavior") != F.lit(EXCLUDED_BEHAVIOR))
    )


def channel_window_counts(events: DataFrame) -> DataFrame:
    kept = promotion_events(events).select("channel", "behavior", "ts_ms")
    counts = sliding_window_agg(
        kept, ["channel", "behavior"], "ts_ms", WINDOW_MS, SLIDE_MS, method="ranges"
    )
    return counts.select("channel", "behavior", "window_end", "cnt")


def marketing_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (channel, behaviour) in every one-hour window sliding by five seconds."""
    return channel_window_counts(read_table(spark, base_dir, "marketing_events"))


# Reference SQL (DuckDB) for the job above.

MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, (ts_ms // 5000 + i) * 5000 AS window_end, count(*)::BIGINT AS cnt
FROM marketing_events, range(1, 721) AS r(i)
WHERE behavior IS NOT NULL AND channel IS NOT NULL AND ts_ms IS NOT NULL AND behavior <> 'UNINSTALL'
GROUP BY ALL
"""
