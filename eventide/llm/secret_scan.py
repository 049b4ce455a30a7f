"""Finding secrets in text: known formats and a battery of randomness tests.

Three patterns catch secrets that carry their own mark: assignments such as ``token = ...``,
access key ids and long hexadecimal strings. Other keys only look random. Every long token
that mixes letters and digits is therefore tested: its encoding (hexadecimal in either case,
base 32 or base 64) is inferred, and three tests ask whether its characters could be
independent and uniform on that alphabet:

- chi-squared: are all characters of the alphabet equally frequent?
- runs: does the string change between the alphabet's halves as often as chance does?
- serial correlation: does a character depend on the one before it?

The smallest of the three p-values, corrected for taking three, rejects ordinary identifiers.
With very many tokens, some true keys would be rejected by chance, so the rejection level is
set over the whole corpus by the Benjamini-Hochberg rule, with weights that grow with a
token's length, as the tests are weak on short tokens. Tokens not rejected are reported.

A slash can belong to a key or to a path that leads to one. A token with slashes is therefore
tested as a whole and in its long parts between them; the parts are reported if the whole is
rejected.

Spans are code point positions with exclusive ends. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import carried, let, read_table, stage, text_of

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
LONG_HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
PART = r"[A-Za-z0-9+_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Share of true keys among the rejected tokens that the rule accepts.
LEVEL = 0.01
# p-values are counted in steps of a hundredth of a power of ten, so the table that sets the
# level has a bounded number of rows.
STEPS, LOWEST = 100, 300

SPAN = "array<struct<start:int,stop:int,kind:int,value:string>>"


# Step widths of scans and searches in arrays, up to the longest array.
WIDTHS = [2 ** k for k in range(31)]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every position, ``combine`` over all values up to it. Each pass doubles the number of
    values that a position covers, so ``n`` values take ``log n`` passes."""

    def scanned(values: Column) -> Column:
        passes = F.filter(F.array(*map(F.lit, WIDTHS)), lambda width: width < F.size(values))
        return F.aggregate(passes, values, lambda so, width: F.transform(
            so, lambda value, i: F.when(i < width, value).otherwise(combine(F.get(so, i - width), value))))

    return let(values, scanned)


def overlaps(spans: Column, reach: Column, token: Column) -> Column:
    """Whether ``token`` shares characters with a span. ``spans`` are sorted by start, and ``reach`` holds
    the furthest stop up to each of them. A binary search counts the spans that start before the token's stop."""
    widths = F.filter(F.array(*map(F.lit, reversed(WIDTHS))), lambda width: width <= F.size(spans))
    before = F.aggregate(widths, F.lit(0), lambda at, width: F.when(
        F.get(spans, at + width - 1)["start"] < token["stop"], at + width).otherwise(at))
    return F.coalesce(F.get(reach, before - 1) > token["start"], F.lit(False))


def matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        hits = F.zip_with(found, values, lambda hit, value: F.struct(F.length(hit).alias("length"), value.alias("value")))
        stops = running(F.zip_with(gaps, found, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b)
        spans = F.zip_with(stops, hits, lambda stop, hit: F.struct(
            (stop - hit["length"]).alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"), hit["value"].alias("value")))
        return F.when(F.size(found) > 0, F.filter(spans, lambda span: F.length(span["value"]) >= least))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(let(found, located), F.array().cast(SPAN))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(690.0))))


def randomness(value: Column) -> Column:
    """The p-value of a token being uniform and independent on its inferred alphabet."""
    alphabet = (
        F.when(value.rlike("^[0-9a-f]+$"), ALPHABETS["hex"])
        .when(value.rlike("^[0-9A-F]+$"), ALPHABETS["upper hex"])
        .when(value.rlike("^[A-Z2-7]+$"), ALPHABETS["base32"])
        .otherwise(ALPHABETS["base64"])
    )
    # URL-safe base 64 uses other marks for the last two characters.
    plain = F.translate(value, "-_", "+/")

    def tests(x: Column) -> Column:
        codes, size = x["codes"], x["size"].cast("double")
        n = F.size(codes).cast("double")
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("one"), b.alias("next")))
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0),
            lambda total, c: total + F.pow(F.size(F.filter(codes, lambda other: other == c)), F.lit(2)),
        )
        uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        half, mean, spread = size / 2, (size - 1) / 2, (size * size - 1) / 12
        changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when(
            (p["one"] < half) != (p["next"] < half), 1.0).otherwise(0.0))
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["one"] - mean) * (p["next"] - mean))
        serial = product / spread / F.sqrt(n - 1)
        smallest = F.least(_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
        return F.least(3 * smallest, F.lit(1.0))

    codes = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1)
    codes = F.filter(codes, lambda c: c >= 0)
    return let(F.struct(codes.alias("codes"), F.length(alphabet).alias("size")), tests)


def _with_parts(token: Column) -> Column:
    """The token, then its long parts between slashes in order."""
    parts = F.transform(matches(token["value"], PART, 3, 0, 20), lambda part: F.struct(
        (token["start"] + part["start"]).alias("start"), (token["start"] + part["stop"]).alias("stop"),
        part["kind"].alias("kind"), part["value"].alias("value")))
    return F.when(token["value"].contains("/"), F.concat(F.array(token), parts)).otherwise(F.array(token))


def _accepted(group: Column, limit: int) -> Column:
    """What to report of a token and its parts: the token if it passes, or else the parts that do."""
    return let(F.filter(group, lambda t: t["step"] < limit), lambda passed: F.when(
        # Only the whole token reaches as far as the last part.
        F.get(passed, F.lit(0))["stop"] >= F.get(passed, F.size(passed) - 1)["stop"], F.slice(passed, 1, 1),
    ).otherwise(passed))


def scan(docs: DataFrame, level: float = LEVEL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (``id``): ``known``, the spans of the three formats, and ``random``, those
    of further tokens that pass the tests. A span has ``start``, ``stop``, ``kind`` (a position
    in ``KINDS``) and ``value``."""
    text = text_of()
    found = carried(docs, id_col, text_col).select(
        "id",
        F.array_sort(F.concat(
            matches(text, ASSIGN, 0, 2, 6), matches(text, ACCESS, 1, 0, 20), matches(text, LONG_HEX, 2, 0, 24),
        )).alias("known"),
        F.transform(matches(text, CANDIDATE, 3, 0, 20), _with_parts).alias("groups"),
    )
    mixed = lambda t: t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]")

    def candidates(known: Column) -> Column:
        # What overlaps a known span needs no test.
        free = lambda t: ~overlaps(known["spans"], known["reach"], t)
        return F.transform("groups", lambda group: F.transform(
            F.filter(group, lambda t: mixed(t) & free(t)), lambda t: F.struct(
                t["start"].alias("start"), t["stop"].alias("stop"), t["kind"].alias("kind"), t["value"].alias("value"),
                _step(randomness(t["value"]), F.length(t["value"])).alias("step"),
            )))

    furthest = running(F.transform("known", lambda k: k["stop"]), F.greatest)
    known = F.struct(F.col("known").alias("spans"), furthest.alias("reach"))
    tested = stage(found.select("id", "known", let(known, candidates).alias("groups")), "secret-candidates")
    limit = _rejection_step(tested.select(F.flatten("groups").alias("tokens")), level)
    return tested.select("id", "known", F.transform(
        F.flatten(F.transform("groups", lambda group: _accepted(group, limit))),
        lambda t: F.struct(*(t[c].alias(c) for c in ("start", "stop", "kind", "value"))),
    ).alias("random"))


def _step(p: Column, length: Column) -> Column:
    """The p-value, divided by the token's weight, as a step on a logarithmic scale."""
    weighted = F.greatest(p / (length / 32.0), F.lit(10.0 ** -LOWEST))
    return F.greatest(F.floor(-F.log10(weighted) * STEPS), F.lit(0)).cast("int")


def _rejection_step(tested: DataFrame, level: float) -> int:
    """Benjamini-Hochberg over all tokens: the smallest step whose p-value is at most
    ``level`` times the share of tokens with such a p-value or a smaller one."""
    steps = tested.select(F.explode("tokens.step").alias("step")).groupBy("step").agg(F.count("*").alias("n"))
    below = F.sum("n").over(Window.orderBy(F.desc("step")))
    ranked = steps.select("step", below.alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all"))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= level * F.col("rank") / F.col("all"))
    first = passed.agg(F.min("step")).first()[0]
    return LOWEST * STEPS + 1 if first is None else first


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each format and where all of them lie."""
    found = scan(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    shape = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return found.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.array_sort(shape(F.col("known")))), 256).alias("base_sha256"),
        _listed(F.array_sort(shape(F.concat("known", "random")))).alias("spans"),
    )
