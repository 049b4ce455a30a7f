"""Rolling (per-key, per-row) aggregates in arrival order.

A keyed stream that emits an updated aggregate after every record becomes, in batch,
one output row per input row holding the aggregate of its key up to that row. All
operators here take the arrival order from an explicit sequence column and run their
running aggregates through :func:`eventide.operators.prefix.running_agg`, split by
buckets of that sequence, so a key that holds a large share of rows is still spread
over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.prefix import line_bucket, running_agg

SEQ_BUCKET = 1 << 20


def first_row_fields(df: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """Per key, the given fields of its first row (smallest ``seq``), as a small table."""
    first = F.min(F.struct(F.col(seq), *[F.col(f) for f in fields])).alias("_first")
    per_key = df.groupBy(key).agg(first)
    return per_key.select(key, *[F.col(f"_first.{f}").alias(f) for f in fields])


def rolling_simple(
    df: DataFrame,
    key: str,
    seq: str,
    value: str,
    func: str,
    out: str,
    keep_first: Sequence[str],
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Running ``func`` ('max', 'min' or 'sum') of ``value`` per key along ``seq``; the
    ``keep_first`` fields are those of the key's first row, as a keyed running
    aggregate over a record type reports them."""
    run = running_agg(
        df.select(key, seq, value),
        [key],
        [seq],
        F.col(value),
        func,
        out,
        bucket=line_bucket(seq, bucket_width),
    )
    firsts = first_row_fields(df, key, seq, keep_first)
    return run.join(firsts, key, "left").select(seq, key, *keep_first, out)


def rolling_extreme_row(
    df: DataFrame,
    key: str,
    seq: str,
    value: str,
    largest: bool,
    carry: Sequence[str],
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Per row, the earlier-or-same row of its key holding the running largest (or
    smallest) non-null ``value``; ties go to the earlier row. Returns ``seq, key,
    src_seq, value`` and the ``carry`` fields of the chosen row (all null while no
    value has been seen)."""
    tie = -F.col(seq) if largest else F.col(seq)
    packed = F.when(
        F.col(value).isNotNull(),
        F.struct(
            F.col(value).alias("v"),
            tie.alias("tie"),
            F.col(seq).alias("src_seq"),
            *[F.col(c).alias(c) for c in carry],
        ),
    )
    run = running_agg(
        df,
        [key],
        [seq],
        packed,
        "max" if largest else "min",
        "_best",
        bucket=line_bucket(seq, bucket_width),
    )
    return run.select(
        seq,
        key,
        F.col("_best.src_seq").alias("src_seq"),
        *[F.col(f"_best.{c}").alias(c) for c in carry],
        F.col("_best.v").alias(value),
    )


_FOLD_STATE = T.StructType(
    [
        T.StructField("_seq", T.LongType()),
        T.StructField("_key", T.LongType()),
        T.StructField("_b", T.LongType()),
        T.StructField("_local", T.DoubleType()),
        T.StructField("_j", T.LongType()),
        T.StructField("_t", T.DoubleType()),
    ]
)


_CARRY = T.StructType(
    [
        T.StructField("_key", T.LongType()),
        T.StructField("_b", T.LongType()),
        T.StructField("_r_in", T.DoubleType()),
    ]
)


def rolling_halving_fold(
    df: DataFrame, key: str, seq: str, value: str, out: str, bucket_width: int = SEQ_BUCKET
) -> DataFrame:
    """Per key along ``seq``: ``r = g`` for the first non-null value ``g``, then
    ``r = (r + g) / 2``; nulls leave ``r`` unchanged. One output row per input row.

    The step is an affine map of ``r``, so buckets of ``seq`` fold independently (in
    parallel, each in one Arrow batch group of bounded size) and are stitched together
    by a sequential pass over one summary row per bucket.
    """
    # The two pandas steps are defined here, self-contained, so that they are shipped
    # to the Python workers by value.
    def _halving_in_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        """Sequential halving fold inside one bucket of one key, from an unknown start.

        ``_local`` is the fold when nothing came before the bucket, ``_j`` the number of
        values folded so far in the bucket and ``_t`` the fold started from zero, so that a
        start value ``r`` gives ``r / 2**_j + _t``.
        """
        pdf = pdf.sort_values("_seq", kind="stable")
        local, t, j = None, 0.0, 0
        locals_, ts, js = [], [], []
        for g in pdf["_v"].tolist():
            if g is not None and g == g:
                local = g if local is None else (local + g) / 2
                t = (t + g) / 2
                j += 1
            locals_.append(local)
            ts.append(t)
            js.append(j)
        return pd.DataFrame(
            {
                "_seq": pdf["_seq"].to_numpy(),
                "_key": pdf["_key"].to_numpy(),
                "_b": pdf["_b"].to_numpy(),
                "_local": pd.array(locals_, dtype="Float64"),
                "_j": js,
                "_t": ts,
            }
        )

    def _carry_between_buckets(pdf: pd.DataFrame) -> pd.DataFrame:
        """The fold value entering every bucket of one key, from the buckets' summaries.

        This runs over one row per bucket, not per record.
        """
        pdf = pdf.sort_values("_b")
        r = None
        out = []
        for local, j, t in zip(pdf["_local"].tolist(), pdf["_j"].tolist(), pdf["_t"].tolist()):
            out.append(r)
            if j > 0:
                r = local if r is None else math.ldexp(r, -j) + t
        return pd.DataFrame(
            {"_key": pdf["_key"].to_numpy(), "_b": pdf["_b"].to_numpy(), "_r_in": pd.array(out, dtype="Float64")}
        )

    staged = df.select(
        F.col(seq).cast("long").alias("_seq"),
        F.col(key).cast("long").alias("_key"),
        line_bucket(seq, bucket_width).alias("_b"),
        F.col(value).cast("double").alias("_v"),
    )
    folded = staged.groupBy("_key", "_b").applyInPandas(_halving_in_bucket, _FOLD_STATE)
    last = F.max_by(F.struct("_local", "_j", "_t"), F.col("_seq")).alias("_last")
    summary = folded.groupBy("_key", "_b").agg(last).select(
        "_key", "_b", "_last._local", "_last._j", "_last._t"
    )
    carry = summary.groupBy("_key").applyInPandas(_carry_between_buckets, _CARRY)
    joined = folded.join(carry, ["_key", "_b"], "left")
    r = F.when(F.col("_r_in").isNull(), F.col("_local")).otherwise(
        F.col("_r_in") / F.pow(F.lit(2.0), F.col("_j")) + F.col("_t")
    )
    return joined.select(
        F.col("_seq").alias(seq), F.col("_key").cast(df.schema[key].dataType).alias(key), r.alias(out)
    )
