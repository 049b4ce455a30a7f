"""Tables from literal collections given by the caller (tuples, records or scalars)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def values_table(
    spark: SparkSession, values: Iterable[Any], schema: T.StructType | str | None = None
) -> DataFrame:
    """A DataFrame of literal values: tuples or records (dicts, dataclass-like objects
    with ``__dict__``) become rows; bare scalars become a one-column table ``value``.

    Meant for small, driver-side constants such as lookup tables and test rows; data
    that grows belongs in files read by Spark.
    """
    items = list(values)
    if items and not isinstance(items[0], (tuple, list, Mapping)) and hasattr(items[0], "__dict__"):
        items = [dict(vars(v)) for v in items]
    if items and not isinstance(items[0], (tuple, list, Mapping)):
        items = [(v,) for v in items]
        if schema is None:
            schema = T.StructType([T.StructField("value", _scalar_type(items[0][0]))])
    return spark.createDataFrame(items, schema)


def _scalar_type(value: Any) -> T.DataType:
    if isinstance(value, bool):
        return T.BooleanType()
    if isinstance(value, int):
        return T.LongType()
    if isinstance(value, float):
        return T.DoubleType()
    return T.StringType()
