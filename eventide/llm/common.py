"""Helpers shared by the corpus operators: reading, staging and text normalisation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
# ASCII white space: the space and the control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, stored as one file or as part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage durably: a lost executor costs a re-read, not a recomputation.
    The write's shuffle files are freed as soon as it ends, so a chain of stages needs
    the disk of its largest stage and not of all of them together.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_path = path
    return staged


def discard(staged: DataFrame) -> None:
    """Delete a table that :func:`stage` wrote in this session, once nothing reads it."""
    path = staged.sparkSession._jvm.org.apache.hadoop.fs.Path(staged.staged_path)
    path.getFileSystem(staged.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it
    inside other lambdas."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    pure = F.octet_length(text) == F.length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def carried(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as ``id``, ``text``, ``mark`` and ``rest``.

    ``mark`` is a hash of the text: together with the id it tells apart rows that share an
    id (or have none) but not their text. ``rest`` holds all other columns in one struct,
    so that no name of theirs can clash with an operator's own.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    return docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(text_col)).alias("mark"),
        (F.struct(*rest) if rest else F.lit(None).cast("struct<none:int>")).alias("rest"),
    )


def restored(df: DataFrame, like: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             **more: Column) -> DataFrame:
    """Undo :func:`carried`: the columns of ``like`` in their order, then ``more``."""
    own = {id_col: F.col("id"), text_col: F.col("text")}
    return df.select(
        *(own.get(c, F.col("rest").getField(c)).alias(c) for c in like.columns),
        *(value.alias(name) for name, value in more.items()),
    )


def join_document(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join :func:`carried` rows with results keyed by ``id`` (null equals null) and ``mark``."""
    found = found.withColumnsRenamed({"id": "found_id", "mark": "found_mark"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark"))
    return rows.join(found, same, how).drop("found_id", "found_mark")
