"""Student record jobs: keyed partitioning and rolling aggregates per class.

Records arrive in ``seq`` order; the key is ``classes``. Every rolling job emits one
row per record with its class's aggregate up to and including that record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import key_by
from eventide.operators.rolling import (
    rolling_extreme_row,
    rolling_halving_fold,
    rolling_simple,
)
from eventide.sources.tables import read_table


def _students(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "students")


def student_key_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student records hash-partitioned by class, rows unchanged."""
    return key_by(_students(spark, base_dir), ["classes"])


def rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum age per class; name and grade of the class's first record."""
    out = rolling_simple(_students(spark, base_dir), "classes", "seq", "age", "max", "age",
                         ["name", "grade"])
    return out.select("seq", "classes", "name", "age", "grade")


def rolling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum age per class; name and grade of the class's first record."""
    out = rolling_simple(_students(spark, base_dir), "classes", "seq", "age", "min", "age",
                         ["name", "grade"])
    return out.select("seq", "classes", "name", "age", "grade")


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of ages per class as BIGINT; name and grade of the first record."""
    students = _students(spark, base_dir).withColumn("age_sum", F.col("age").cast("long"))
    out = rolling_simple(students, "classes", "seq", "age_sum", "sum", "age_sum",
                         ["name", "grade"])
    return out.select("seq", "classes", "name", "age_sum", "grade")


def rolling_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record, the class's record with the largest age so far (earlier wins ties)."""
    out = rolling_extreme_row(_students(spark, base_dir), "classes", "seq", "age", True,
                              ["name", "grade"])
    return out.select("seq", "classes", "src_seq", "name", "age", "grade")


def rolling_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record, the class's record with the smallest age so far (earlier wins ties)."""
    out = rolling_extreme_row(_students(spark, base_dir), "classes", "seq", "age", False,
                              ["name", "grade"])
    return out.select("seq", "classes", "src_seq", "name", "age", "grade")


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class, each new grade averaged with the previous result (90, 80, 100 give
    90, 85, 92.5); one row per record."""
    out = rolling_halving_fold(_students(spark, base_dir), "classes", "seq", "grade", "grade")
    return out.select("seq", "classes", "grade")


# Reference SQL (DuckDB) for the jobs above.

STUDENT_KEY_BY_SQL = "SELECT seq, name, age, classes, grade FROM students"

_RUN = "OVER (PARTITION BY classes ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FIRST = "OVER (PARTITION BY classes ORDER BY seq)"

ROLLING_MAX_SQL = f"""
SELECT seq, classes, first_value(name) {_FIRST} AS name, max(age) {_RUN} AS age,
       first_value(grade) {_FIRST} AS grade
FROM students
"""

ROLLING_MIN_SQL = f"""
SELECT seq, classes, first_value(name) {_FIRST} AS name, min(age) {_RUN} AS age,
       first_value(grade) {_FIRST} AS grade
FROM students
"""

ROLLING_SUM_SQL = f"""
SELECT seq, classes, first_value(name) {_FIRST} AS name, sum(age::BIGINT) {_RUN}::BIGINT AS age_sum,
       first_value(grade) {_FIRST} AS grade
FROM students
"""

ROLLING_MAX_BY_SQL = f"""
WITH r AS (
  SELECT seq, classes,
         arg_max(seq, CASE WHEN age IS NOT NULL THEN struct_pack(a := age, b := -seq) END) {_RUN} AS src_seq
  FROM students
)
SELECT r.seq, r.classes, r.src_seq, s.name, s.age, s.grade
FROM r LEFT JOIN students s ON s.seq = r.src_seq
"""

ROLLING_MIN_BY_SQL = f"""
WITH r AS (
  SELECT seq, classes,
         arg_min(seq, CASE WHEN age IS NOT NULL THEN struct_pack(a := age, b := seq) END) {_RUN} AS src_seq
  FROM students
)
SELECT r.seq, r.classes, r.src_seq, s.name, s.age, s.grade
FROM r LEFT JOIN students s ON s.seq = r.src_seq
"""

ROLLING_REDUCE_SQL = f"""
WITH l AS (
  SELECT seq, classes, list_filter(list(grade) {_RUN}, lambda x: x IS NOT NULL) AS gs FROM students
)
SELECT seq, classes,
       CASE WHEN len(gs) > 0 THEN list_reduce(gs, lambda a, b: (a + b) / 2) END AS grade
FROM l
"""
