"""Running caller-supplied Python functions as Spark operators.

Built-in column expressions are always preferred; these wrappers are for logic a user
brings. All of them move data in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never one row per call across the JVM boundary.

* :func:`map_values`, :func:`filter_rows`, :func:`key_by_function`: per-row map,
  predicate and grouping key.
* :func:`flat_map`: one row in, any number out.
* :func:`fold_per_key`: an ordered, possibly non-associative fold per key that emits
  every step.
* :func:`incremental_aggregate`: a mergeable accumulator (create, add, merge, result),
  merged map-side before the shuffle.
* :func:`window_apply`: a function of key, window bounds and the window's pre-aggregate.
* :func:`with_lifecycle`: set-up once per task before any row, tear-down after.
* :func:`keyed_process` (in :mod:`eventide.streaming.keyed`): per-key state and
  event-time timers on a stream.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_values(fn: Callable[..., Any], return_type: T.DataType | str, *cols: str | Column) -> Column:
    """A column computed by ``fn`` from the given columns' values, row by row, in Arrow
    batches. ``fn`` receives plain Python values (None for nulls)."""

    @F.pandas_udf(return_type)
    def apply(*series: pd.Series) -> pd.Series:
        rows = zip(*[s.astype(object).where(s.notna(), None) for s in series])
        return pd.Series([fn(*values) for values in rows])

    return apply(*cols)


def filter_rows(df: DataFrame, predicate: Callable[..., bool], *cols: str) -> DataFrame:
    """Rows for which ``predicate`` of the given columns' values is true."""
    keep = map_values(lambda *v: bool(predicate(*v)), T.BooleanType(), *cols)
    return df.where(keep)


def key_by_function(
    df: DataFrame, key_fn: Callable[..., Any], key_type: T.DataType | str, *cols: str,
    key_col: str = "key",
) -> DataFrame:
    """Rows with ``key_col`` from ``key_fn``, hash-partitioned on it so that equal keys
    share a partition."""
    keyed = df.withColumn(key_col, map_values(key_fn, key_type, *cols))
    return keyed.repartition(key_col)


def flat_map(
    df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each call yields any number of output rows
    (dicts matching ``schema``)."""
    names = _names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [row for rec in pdf.to_dict("records") for row in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def fold_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fn: Callable[[Any, dict], Any],
    emit: Callable[[dict, Any], dict],
    schema: T.StructType | str,
) -> DataFrame:
    """Fold the rows of every key in ``order`` with ``state = fn(state, row)`` (state is
    None before the key's first row) and emit ``emit(row, state)`` after every step.

    ``fn`` need not be associative, so a key's rows are folded in one pass: rows are
    hash-partitioned by key and sorted within partitions, and every task streams its
    Arrow batches through the fold, carrying only the current key's state. Memory stays
    bounded however many rows a key has; a key's rows are one task's sequential work.
    """
    names = _names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                k = rec[key]
                if k != current:
                    current, state = k, None
                state = fn(state, rec)
                out.append(emit(rec, state))
            yield pd.DataFrame(out, columns=names)

    placed = df.repartition(key).sortWithinPartitions(key, *order)
    return placed.mapInPandas(run, schema)


def incremental_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    create: Callable[[], Any],
    add: Callable[[Any, dict], Any],
    merge: Callable[[Any, Any], Any],
    result: Callable[[Any], Any],
    result_type: T.DataType,
    out: str = "value",
    max_keys: int = 100_000,
) -> DataFrame:
    """Aggregate per key with a mergeable accumulator.

    Every task folds its rows into one accumulator per key (``create`` then ``add``), so
    only one small pickled accumulator per key and task crosses the shuffle; the
    accumulators of a key are then combined with ``merge`` and turned into the output
    by ``result``. A key holding a third of the rows costs few accumulators per task. A task
    that holds ``max_keys`` accumulators sends them on and starts afresh, so its memory does
    not grow with the number of keys.
    """
    keys = list(keys)
    partial_schema = T.StructType(
        [df.schema[k] for k in keys] + [T.StructField("_acc", T.BinaryType())]
    )

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                acc = accs.get(k)
                accs[k] = add(create() if acc is None else acc, rec)
                if len(accs) >= max_keys:
                    yield packed(accs)
                    accs = {}
        yield packed(accs)

    def packed(accs: dict) -> pd.DataFrame:
        rows = [list(k) + [pickle.dumps(a)] for k, a in accs.items()]
        return pd.DataFrame(rows, columns=[*keys, "_acc"])

    final_schema = T.StructType(
        [df.schema[k] for k in keys] + [T.StructField(out, result_type)]
    )

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        first = pdf.iloc[0]
        return pd.DataFrame([[*(first[k] for k in keys), result(acc)]], columns=[*keys, out])

    partials = df.mapInPandas(partial, partial_schema)
    return partials.groupBy(*keys).applyInPandas(combine, final_schema)


def window_apply(
    aggregated: DataFrame,
    fn: Callable[[dict], dict],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every pre-aggregated (key, window) row, given as a dict with the
    key, ``window_start``, ``window_end`` and the aggregate; it returns one output row.

    Working on the pre-aggregate keeps a window's rows out of Python entirely."""
    return flat_map(aggregated, lambda rec: [fn(rec)], schema)


def with_lifecycle(
    df: DataFrame,
    setup: Callable[[], Any],
    process: Callable[[Any, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[Any], None],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``setup`` once per task before its first batch, ``process(resource, batch)``
    for every Arrow batch, and ``teardown(resource)`` once after the last, also when
    processing fails (for example to open and close a connection)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield process(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def _names(schema: T.StructType | str) -> list[str]:
    if isinstance(schema, T.StructType):
        return schema.fieldNames()
    return [part.strip().split()[0] for part in schema.split(",")]
