"""Top-N per group.

``row_number() <= n`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle, so each task sends at most ``n`` rows per
group and a group with millions of candidates never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_by`` order, numbered 1..n.

    ``order_by`` must end in a unique tie-breaker so that the ranking is total.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_col) <= F.lit(n))
