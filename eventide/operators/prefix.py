"""Running (prefix) aggregates over an ordered sequence, split so that no key is one task.

A running maximum over arrival order, or a running count per hot key, is naturally a
window function partitioned by the key. That puts every row of a key, or of the whole
feed when there is no key, into one task. Here the order is cut into buckets of a
monotone bucket column (for example ``line_no // 2**20`` or the day of an event time):

1. every bucket is aggregated on its own (a small table: keys x buckets),
2. a running aggregate over that small table gives each bucket the value carried in
   from all earlier buckets of its key,
3. the carry is joined back and combined with the running aggregate inside the bucket.

Step 3 is a window partitioned by ``keys + bucket``, so a task holds at most one
bucket of one key. The carry table is joined with a plain equi-join; adaptive query
execution turns it into a broadcast at run time when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import key_by

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(func: str, carry: Column, local: Column) -> Column:
    if func == "max":
        return F.greatest(carry, local)
    if func == "min":
        return F.least(carry, local)
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    )


def running_agg(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    func: str,
    out: str,
    inclusive: bool = True,
    bucket: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: ``func`` ('max', 'min' or 'sum') of ``value`` over the rows of the
    same ``keys`` that come before this row in ``order`` (and the row itself when
    ``inclusive``). Null values are ignored; the result is null when no value counts.

    ``bucket`` must be a column that never decreases along ``order`` within a key.
    Without it the running aggregate is one window per key.

    ``tasks`` is for large inputs whose keys are never null and whose rows are dealt to that many
    tasks by keys and bucket already; they then stay where they are.
    """
    keys = list(keys)
    agg = _AGGS[func]
    end = Window.currentRow if inclusive else -1
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(out, agg(value).over(w))

    staged = df.withColumn("_pb", bucket).withColumn("_pv", value)
    totals = staged.groupBy(*keys, "_pb").agg(agg("_pv").alias("_pt"))
    if tasks:
        totals = key_by(totals, keys, tasks)
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"_pk_{k}") for k in keys],
        F.col("_pb").alias("_pcb"),
        agg("_pt").over(before).alias("_pc"),
    )
    cond = F.col("_pb") == F.col("_pcb")
    for k in keys:
        carried = F.col(f"_pk_{k}")
        cond = cond & (F.col(k) == carried if tasks else F.col(k).eqNullSafe(carried))
    joined = staged.join(carry, cond, "left")
    inside = Window.partitionBy(*keys, "_pb").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end
    )
    result = joined.withColumn(out, _combine(func, F.col("_pc"), agg("_pv").over(inside)))
    return result.drop("_pb", "_pv", "_pcb", "_pc", *[f"_pk_{k}" for k in keys])


def line_bucket(col: str, width: int) -> Column:
    """Bucket of an arrival-position column: consecutive runs of ``width`` positions."""
    c = F.col(col)
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")
