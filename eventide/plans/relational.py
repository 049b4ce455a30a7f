"""Relational forms of the top-item job: a named view, SQL ranking and changelogs.

The windowed counts are registered as a view and ranked by one SQL statement; the
whole job can also be written as a single SQL statement over a view of the behaviour
rows with an event-time column. Spark plans both into the same physical operators as
the DataFrame form (partial top-N before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.items import behavior_rowtime_view, item_window_counts
from eventide.sources.tables import read_table
from eventide.streaming.changelog import apply_changelog, as_changelog

RANK_COUNTS_SQL = """
SELECT item_id, window_end, cnt, row_num FROM (
  SELECT item_id, window_end, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS BIGINT) AS row_num
  FROM {view}
) WHERE row_num <= {n}
"""

TOP_ITEMS_ONE_STATEMENT_SQL = """
SELECT item_id, cnt, window_end, row_num FROM (
  SELECT item_id, cnt, window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS BIGINT) AS row_num
  FROM (
    SELECT item_id, COUNT(*) AS cnt, unix_millis(window.end) AS window_end
    FROM {view}
    WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL
    GROUP BY item_id, window(ts, '1 hour', '5 minutes')
  )
) WHERE row_num <= {n}
"""


def top_items_table(
    spark: SparkSession, base_dir: str, n: int = 5, view_name: str = "item_window_counts"
) -> DataFrame:
    """Windowed counts as a named view, ranked by SQL, delivered as a changelog and
    returned folded (the rows left after every change is applied)."""
    counts = item_window_counts(read_table(spark, base_dir, "user_behavior"))
    counts.createOrReplaceTempView(view_name)
    ranked = spark.sql(RANK_COUNTS_SQL.format(view=view_name, n=n))
    changes = as_changelog(ranked)
    return apply_changelog(changes)


def top_items_sql(
    spark: SparkSession, base_dir: str, n: int = 5, view_name: str = "behavior_rowtime"
) -> DataFrame:
    """The top-item job as one SQL statement over a view with an event-time column."""
    behavior_rowtime_view(spark, base_dir, view_name)
    return spark.sql(TOP_ITEMS_ONE_STATEMENT_SQL.format(view=view_name, n=n))


# Reference SQL (DuckDB) for the jobs above.

TOP_ITEMS_TABLE_SQL = """
WITH v AS (
  SELECT item_id, ts_s * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
), c AS (
  SELECT (t // 300000 + i) * 300000 AS window_end, item_id, count(*)::BIGINT AS cnt
  FROM v, range(1, 13) AS r(i) GROUP BY ALL
)
SELECT item_id, window_end, cnt, row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::BIGINT AS row_num FROM c
) WHERE row_num <= 5
"""

TOP_ITEMS_SQL_SQL = TOP_ITEMS_TABLE_SQL
