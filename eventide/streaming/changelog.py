"""Changelog (retract/add) output and folding.

A changelog carries rows with an ``is_add`` flag: ``true`` adds the row to the result,
``false`` retracts an earlier copy. Folding a changelog in any order gives the result,
because every row's net count (additions minus retractions) is all that survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_changelog(result: DataFrame) -> DataFrame:
    """The changelog of a result that never changes: every row added once."""
    return result.select(F.lit(True).alias("is_add"), *result.columns)


def diff_changelog(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change rows turning ``old`` into ``new``: retractions of rows that left and
    additions of rows that entered (multiset difference; unchanged rows emit nothing)."""
    cols = new.columns
    retract = old.select(*cols).exceptAll(new.select(*cols))
    add = new.select(*cols).exceptAll(old.select(*cols))
    return retract.select(F.lit(False).alias("is_add"), *cols).unionByName(
        add.select(F.lit(True).alias("is_add"), *cols)
    )


def apply_changelog(changes: DataFrame) -> DataFrame:
    """Fold a changelog into the rows it leaves, each repeated by its net count."""
    cols = [c for c in changes.columns if c != "is_add"]
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    net = changes.groupBy(*cols).agg(F.sum(sign).alias("_net"))
    kept = net.where(F.col("_net") > 0)
    return kept.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_net").cast("int"))).alias("_i")).drop("_i")
