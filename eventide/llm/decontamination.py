"""Finding benchmark passages in documents: a prefix-filtered set join on word windows.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is one window).
A document holds a window if its words occur there in a row, so any one word of the window
must occur: the window's rarest word in the corpus is its *prefix*, and only documents'
occurrences of prefix words are looked at. Each such occurrence fixes where the window would
have to lie; it must fit into the document, and its words are then compared one by one.

The windows are joined by broadcast in blocks of bounded size, so a large benchmark takes
more passes over the documents instead of more memory. Only hits and one row per document
are ever shuffled.

Words are runs of digits, ASCII letters in lower case and non-ASCII characters. Null texts
have no words. Rows that share an id but not their text are separate documents; fully equal
rows have one result row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ascii_lower, carried, join_document, read_table, stage, text_of

WINDOW = 13
# Windows per broadcast block: about 10 MB.
BLOCK_WINDOWS = 50_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(ascii_lower(text), NOT_WORD, -1), "")


def item_windows(items: DataFrame, size: int = WINDOW, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Every distinct window of every item: ``item``, ``window`` (its words), ``word`` and
    ``at`` for each word and its position there."""
    words = items.select(F.col(id_col).cast("string").alias("item"),
                         words_of(text_of(text_col)).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (
        words.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item", F.slice("words", F.col("start") + 1, size).alias("window")).distinct()
        .select("item", "window", F.posexplode("window").alias("at", "word"))
    )


def word_counts(docs: DataFrame, words: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each of ``words`` (a benchmark's vocabulary) occurs in all documents."""
    found = docs.select(F.explode(words_of(text_of(text_col))).alias("word"))
    blocks = words.count() // BLOCK_WINDOWS + 1
    parts = [
        found.join(F.broadcast(words.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block)), "word")
        for block in range(blocks)
    ]
    return reduce(DataFrame.union, parts).groupBy("word").agg(F.count("*").alias("n"))


def find_windows(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document (``id``, ``mark``): ``n_words``, the ``[start, stop)`` ``spans`` of words
    covered by benchmark windows, and the ``items`` they come from."""
    windows = stage(item_windows(items, size), "benchmark-windows")
    counts = word_counts(docs, windows.select("word").distinct(), text_col)
    rarity = F.struct(F.coalesce("n", F.lit(0)), "word", "at")
    prefixes = stage(
        windows.join(counts, "word", "left").groupBy("item", "window")
        .agg(F.min(rarity).alias("rarest"))
        .groupBy("window", "rarest").agg(F.collect_set("item").alias("items"))
        .select("window", "items", F.col("rarest.word").alias("prefix"), F.col("rarest.at").alias("at")),
        "benchmark-prefixes",
    )
    blocks = prefixes.count() // BLOCK_WINDOWS + 1
    # A null word behind the last one stands for the document itself.
    each = carried(docs, id_col, text_col).select("id", "mark", words_of(text_of()).alias("words")).select(
        "id", "mark", "words",
        F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("pos", "word"),
    )
    start = F.col("pos") - F.col("at")
    same = (
        (F.col("word") == F.col("prefix")) & (start >= 0)
        & (start + F.size("window") <= F.size("words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    )
    hits = [
        each.join(F.broadcast(prefixes.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)), same, "left")
        .where("word is null or window is not null")
        .select("id", "mark", F.size("words").alias("n_words"), "items",
                F.when(F.col("window").isNotNull(),
                       F.struct(start.alias("start"), (start + F.size("window")).alias("stop"))).alias("span"))
        for block in range(blocks)
    ]
    return reduce(DataFrame.union, hits).groupBy("id", "mark").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Words in the union of sorted spans."""
    first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["stop"] - F.greatest(span["start"], so_far["end"]), F.lit(0))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["end"], span["stop"]).alias("end"))

    return F.aggregate(spans, first, step, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, share: int = 20) -> DataFrame:
    """``n_words``, ``n_hit``, ``items`` and ``contaminated`` per document: whether benchmark
    windows cover at least one word in ``share``."""
    found = find_windows(docs, items, size).withColumn("n_hit", _covered(F.col("spans")))
    return found.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; columns stay as they are."""
    bad = contamination(docs, items).where("contaminated").select("id", "mark")
    same = docs["doc_id"].eqNullSafe(bad["id"]) & (F.xxhash64(docs["text"]) == bad["mark"])
    return docs.join(bad, same, "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    # Fully equal rows were counted as one document; each gets the result.
    return join_document(carried(docs).select("id", "mark"), found).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
