"""Key-based placement of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many input rows per task keep its sorts and hash tables near 250 MB, also where rows lie in 12 windows.
ROWS_PER_TASK = 125_000


def tasks_for(rows: DataFrame, rows_per_task: int | None = None) -> int | None:
    """Number of tasks for work that cannot be reduced before it is shuffled, so that the memory of a task
    does not grow with the input; None (the session's own number) if one task would do.

    The rows are counted for it, which for a stored table reads only the ends of its files."""
    tasks = -(-rows.count() // (rows_per_task or ROWS_PER_TASK))
    if tasks <= 1:
        return None
    return max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` so that all rows with equal ``keys`` share a partition.

    Rows are unchanged. A later aggregation or window on the same keys reuses this
    partitioning instead of shuffling again.
    """
    cols = [F.col(k) for k in keys]
    if partitions is None:
        return df.repartition(*cols)
    return df.repartition(partitions, *cols)
