"""Line and token operators for text feeds.

Tokenisation follows a plain split at single spaces: trailing spaces (U+0020 only)
are removed first, leading and doubled spaces give empty tokens, an empty line gives
one empty token and a line made only of spaces gives none. Nothing is case-folded or
normalised; tabs and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import line_bucket, running_agg

LINE_BUCKET = 1 << 16


def first_token(col: Column) -> Column:
    """Text before the first space, or the whole value when it has none."""
    return F.substring_index(col, " ", 1)


def drop_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Rows whose ``col`` does not end with ``suffix`` (exact, case-sensitive)."""
    return df.where(~F.col(col).endswith(F.lit(suffix)))


def tokenize(df: DataFrame, col: str = "value", token_col: str = "token") -> DataFrame:
    """One row per token with its 0-based position ``pos``; other columns kept."""
    value = F.col(col)
    trimmed = F.rtrim(value)
    kept = df.where(~((value != F.lit("")) & (trimmed == F.lit(""))))
    others = [c for c in df.columns if c != col]
    return kept.select(
        *others, F.posexplode(F.split(trimmed, " ", -1)).alias("pos", token_col)
    ).withColumn("pos", F.col("pos").cast("long"))


def word_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(word, cnt)``: occurrences of every distinct token."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(
    tokens: DataFrame, token_col: str = "token", bucket_width: int = LINE_BUCKET
) -> DataFrame:
    """One row per token occurrence with ``n``, its word's count so far in reading order
    (``line_no``, then ``pos``). The running count is split by line buckets, so a word
    that fills much of the text is counted by many tasks."""
    words = tokens.withColumnRenamed(token_col, "word")
    counted = running_agg(
        words,
        ["word"],
        ["line_no", "pos"],
        F.lit(1).cast("long"),
        "sum",
        "n",
        bucket=line_bucket("line_no", bucket_width),
    )
    return counted.select("line_no", "pos", "word", "n")
