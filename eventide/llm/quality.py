"""Rule-based document quality with cross-document line frequency.

Text rules reject documents that are very short or repeat themselves. The frequency rule
looks for boilerplate: normalised lines are hashed and the distinct documents that hold each
line are counted per host; lines above the limit are taken out, and a document that keeps
too few of its words is rejected as depleted.

Copies of one text count as one document, so they never make each other's lines look like
boilerplate. Of the texts that share a boilerplate line, the one with the smallest hash is taken as
its origin and keeps it. A notice and a text with many edited versions therefore stay in
the corpus once, and what consists mostly of them elsewhere is rejected.

Everything about a single document is computed inside its row, with array functions; only
line hashes are shuffled. Null texts have no words and are rejected. Null hosts form one
host. Fully equal rows have one result row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import (
    SPACE_CLASS,
    SPACES,
    carried,
    let,
    read_table,
    stage,
    text_of,
)

RUN = 8  # words in a window that counts as repeated
PARTS = 16  # tasks that share the documents of one line


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_CLASS + "+", -1), "")


def repeated_words(words: Column, run: int = RUN) -> Column:
    """Words that lie in a window of ``run`` words found twice or more."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - run)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i + 1, run)))

    def covered(found: Column) -> Column:
        """Positions of repeated windows, then the words below their union."""
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(
            p, lambda x, j: (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"])))
        at = F.array_sort(F.transform(twice, lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            at, first,
            lambda so, i: F.struct((so["n"] + i + run - F.greatest(i, so["end"])).alias("n"), (i + run).alias("end")),
            lambda so: so["n"],
        )

    # Most texts repeat nothing, which the distinct count shows cheaply.
    counted = let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
    )
    return F.when(F.size(words) < run, 0).otherwise(counted).cast("long")


def text_measures(rows: DataFrame) -> DataFrame:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``base_failed`` for carried rows, and ``lines``: (hash, words) of its normalised lines."""
    text = text_of()
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    measured = rows.select(
        "id", "mark", "rest", _words(text).alias("words"), full_lines.alias("full"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select(
        "id", "mark", "rest", "n_symbols", "full",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform("full", lambda line: F.struct(
            F.xxhash64(F.lower(F.trim(line, F.lit(SPACES)))).alias("line"),
            F.size(F.split(F.trim(line, F.lit(SPACES)), SPACE_CLASS + "+", -1)).alias("words"),
        )).alias("lines"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.drop("full").withColumn("base_failed", failed)


def boilerplate(lines: DataFrame, min_docs: int) -> DataFrame:
    """(``host``, ``line``) pairs that at least ``min_docs`` different texts of a host hold, with the
    ``origin`` among them. ``lines`` has a row per line with the hash of its text, ``mark``."""
    # Distinct texts are spread over the tasks also if all of them share one line.
    return lines.select("host", "line", "mark").distinct().groupBy("host", "line").agg(
        F.count("*").alias("docs"), F.min("mark").alias("origin")).where(F.col("docs") >= min_docs).drop("docs")


def judge(docs: DataFrame, host_col: str = "source", min_docs: int = 10,
          min_left: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures, ``n_left`` (words outside boilerplate lines) and ``kept`` per document
    (``id``, ``mark``). A line is boilerplate if ``min_docs`` different texts of a host hold it. A document
    is depleted if less than ``min_left`` of its words are left."""
    rows = carried(docs, id_col, text_col)
    host = F.coalesce(F.col("rest").getField(host_col).cast("string"), F.lit(""))
    measures = stage(text_measures(rows).withColumn("host", host).withColumn(
        "row", F.monotonically_increasing_id()).drop("rest"), "quality-measures")
    lines = measures.select("row", "host", "mark", F.inline("lines"))
    common = boilerplate(lines, min_docs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    held = lines.withColumn("part", (F.col("row") % PARTS).cast("int")).join(common, ["host", "line", "part"])
    lost = held.where("mark != origin").groupBy("row").agg(F.sum("words").alias("lost"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return measures.drop("lines", "host").join(lost, "row", "left").withColumn("n_left", left).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_left") >= min_left * F.col("n_words"))
    ).drop("lost", "row")


def keep_good(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """``docs`` without the rejected documents; columns stay as they are."""
    bad = judge(docs, host_col).where("not kept").select("id", "mark")
    same = docs["doc_id"].eqNullSafe(bad["id"]) & (F.xxhash64(docs["text"]) == bad["mark"])
    return docs.join(bad, same, "left_anti")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge(docs).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "n_left",
    )
