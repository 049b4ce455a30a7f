"""Text jobs: line scans, token maps, filters and word counts over a text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.text import (
    drop_suffix,
    first_token as first_token_expr,
    running_word_counts,
    tokenize,
    word_counts,
)
from eventide.sources.tables import read_table


def text_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line, exactly as stored."""
    return read_table(spark, base_dir, "text_lines").select("line_no", "value")


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated token of every line."""
    return tokenize(text_line_scan(spark, base_dir)).select("line_no", "pos", "token")


def first_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line mapped to its text before the first space."""
    lines = text_line_scan(spark, base_dir)
    return lines.select("line_no", first_token_expr(F.col("value")).alias("token"))


def drop_scala_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not end with 'scala'."""
    return drop_suffix(text_line_scan(spark, base_dir), "value", "scala")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every distinct token."""
    return word_counts(tokens(spark, base_dir))


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """A token's running count after each of its occurrences, in reading order."""
    return running_word_counts(tokens(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above.

TEXT_LINE_SCAN_SQL = "SELECT line_no, value FROM text_lines"

TOKENS_SQL = """
WITH l AS (
  SELECT line_no, string_split(rtrim(value, ' '), ' ') AS f FROM text_lines
  WHERE NOT (value <> '' AND rtrim(value, ' ') = '')
), e AS (SELECT line_no, f, unnest(generate_series(1, len(f))) AS i FROM l)
SELECT line_no, (i - 1)::BIGINT AS pos, f[i] AS token FROM e
"""

FIRST_TOKEN_SQL = """
SELECT line_no, CASE WHEN strpos(value, ' ') = 0 THEN value
                     ELSE substr(value, 1, strpos(value, ' ') - 1) END AS token
FROM text_lines
"""

DROP_SCALA_LINES_SQL = "SELECT line_no, value FROM text_lines WHERE NOT suffix(value, 'scala')"

WORD_COUNT_SQL = f"SELECT token AS word, count(*)::BIGINT AS cnt FROM ({TOKENS_SQL}) GROUP BY 1"

WORD_COUNT_RUNNING_SQL = f"""
SELECT line_no, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_no, pos)::BIGINT AS n
FROM ({TOKENS_SQL})
"""
