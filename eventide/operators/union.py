"""Merging same-typed streams or tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Multiset union of any number of DataFrames with the same columns, matched by
    name; duplicates are kept and no order is promised. Works for batch and streaming
    inputs alike."""
    return reduce(lambda acc, df: acc.unionByName(df), others, first)
