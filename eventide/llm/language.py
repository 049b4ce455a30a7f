"""Language identification with error-correcting output codes.

Every language gets a codeword of a few bits. One binary classifier per bit, linear in
hashed byte n-grams, says for a text how strongly the bit is set; the language whose
codeword has the smallest loss against these margins is chosen, so a few wrong classifiers
do not change the answer. The margin between the best and the second-best codeword gives
the score and flags ambiguous texts.

The classifiers are log-odds of n-gram frequencies, counted over all training documents, so
training is one distributed aggregation. The model is a table of fixed size: n-gram buckets
times bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_table

BUCKETS = 1 << 13
# Texts are scanned in pieces of this many bytes, so a long text needs no more memory.
PIECE = 1 << 20
UNKNOWN = "und"


def _ngrams(text: str) -> np.ndarray:
    """How often each bucket of byte 1-, 2- and 3-grams occurs in the lower-cased text."""
    data = np.frombuffer(b" " + text.lower().encode() + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data), PIECE):
        x = data[at : at + PIECE + 2].astype(np.uint32)
        pairs = (x[:-1] << 8) | x[1:]
        triples = (pairs[:-1] << 8) | x[2:]
        for grams, salt in ((x, 1), (pairs, 2), (triples, 3)):
            mixed = (grams * np.uint32(2654435761) + np.uint32(salt * 40503)) >> np.uint32(32 - 13)
            counts += np.bincount(mixed, minlength=BUCKETS)
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts = _ngrams(text)
            # Each text weighs the same, however long it is.
            totals[lang] = totals.get(lang, 0) + counts / counts.sum()
    for lang, counts in totals.items():
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * BUCKETS, "bucket": np.arange(BUCKETS), "share": counts}
        )


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 (rows of a Hadamard matrix without its constant column):
    any two differ in half of the bits or more."""
    matrix = np.ones((1, 1))
    while len(matrix) < max(n, 8):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:n, 1:]


class LanguageModel:
    """The languages, their codewords and the bit classifiers' weights."""

    def __init__(self, languages: list[str], shares: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages))
        rates = (shares + 1e-7) / (shares + 1e-7).sum(axis=1, keepdims=True)
        sides = [(self.codes.T == side) @ rates / np.maximum((self.codes.T == side).sum(1), 1)[:, None]
                 for side in (1, -1)]
        # A bit that all languages share says nothing.
        self.used = [bool((self.codes[:, j] == 1).any() and (self.codes[:, j] == -1).any())
                     for j in range(self.codes.shape[1])]
        self.weights = np.where(np.array(self.used)[:, None],
                                np.log(np.maximum(sides[0], 1e-12)) - np.log(np.maximum(sides[1], 1e-12)), 0).T

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = _ngrams(text)
        margins = np.tanh(4 * (counts @ self.weights) / counts.sum())
        # Exponential loss, weighted by how sure each classifier is.
        sure = np.abs(margins) + 1e-9
        losses = (np.exp(-self.codes * margins) * sure).sum(axis=1) / sure.sum()
        odds = np.exp(-4 * (losses - losses.min()))
        best = int(np.argmin(losses))
        score = float(odds[best] / odds.sum())
        runner_up = np.delete(odds, best).max(initial=0.0)
        return self.languages[best], score, bool(runner_up > 0.5)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language. Only languages times buckets sums
    come to the driver. Without such rows the model answers ``und`` always."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = (
        rows.mapInArrow(_count, "lang string, bucket long, share double")
        .groupBy("lang", "bucket").agg(F.sum("share").alias("share")).toPandas()
    )
    table = sums.pivot(index="lang", columns="bucket", values="share").sort_index()
    return LanguageModel(list(table.index), table.to_numpy(dtype=float).reshape(len(table), BUCKETS))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language`` of ``lang``, ``score`` and ``ambiguous`` (replacing
    a column of that name). Null texts and texts without a letter are ``und``."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.predict, texts), columns=["lang", "score", "ambiguous"])

    return docs.withColumn("language", predicted(F.col(text_col)))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )
