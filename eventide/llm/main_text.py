"""The main text of web pages, found with a style tree of each site.

The pages of a site come from a few templates, so the same menus and notices stand at the same place
everywhere, while articles differ. The element trees of all pages of a host are merged into one: a
node stands for all elements with the same path of tags, classes and ids. Its importance is the entropy of
its contents and of its inner structure over the pages, from 0 (the same on all) to 1 (different on each).
Branches whose importance is low, compared with that of the article around them, are removed from every page.

Some elements say what they are: a ``nav`` or a ``div class="ad"`` is no part of an article however often it
changes, and ``article`` or ``main`` holds the main text where a page has one. These names count first.
Where an article has many copies, all its parts repeat equally, so none of them looks like a notice.

The merged trees are small, with one row per host and path. Pages are read twice and parsed on their own each
time. They are joined with their host's list of removed branches, which Spark broadcasts if it is small; a
host with very many pages is spread over several tasks otherwise.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_table, stage

# Share of the surrounding article's entropy below which a branch is removed.
LEAST_IMPORTANCE = 0.2
# Pages of a host that must have a branch before its entropy says anything.
LEAST_PAGES = 4
SALTS = 16

# Elements that never hold main text, whatever is in them.
SKIPPED = frozenset("nav footer aside form menu button select dialog iframe object canvas audio video datalist".split())
# The same for words in class, id and role. "header" counts outside of an article only.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription paywall share sharing social breadcrumb "
    "breadcrumbs menu nav navbar navigation sidebar complementary widget related recommended recommendations trending "
    "comment comments commentlist disqus replies respond reply footer contentinfo login signup search pagination pager "
    "toolbar skip".split())
HEADERS = frozenset("header masthead topbar".split())
MAIN_WORDS = frozenset("main articlebody".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements that often follow each other; all of one parent share a node.
SERIES = HEADINGS | frozenset("p li dt dd tr td th blockquote pre figure".split())
# An opening tag ends an open element of these kinds, unless one of the others is in between.
ENDS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
ENDS_P = (("p",), ("table", "td", "th", "button", "object"))

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*))>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|\Z)|display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS = re.compile(r"\d+")


@dataclass(slots=True)
class Element:
    tag: str
    path: int
    removed: bool
    depth: int  # 2 inside an article, 1 inside a main element, 0 elsewhere
    series: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Node:
    """All elements of a page with one path."""

    parent: int
    root: int
    depth: int
    heading: bool
    content: int = 0
    shape: int = 0
    last: str = ""
    chars: int = 0
    linked: int = 0


def _number(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed & 0xFFFFFFFFFFFFFFFF)


class Page:
    """Text blocks of a page and the nodes they stand in; branches in ``removed`` are left out."""

    def __init__(self, source: str, removed: frozenset[int] = frozenset()):
        self.nodes: dict[int, Node] = {0: Node(-1, 0, 0, False)}
        self.blocks: list[tuple[int, str]] = []
        self.removed = removed
        self.stack = [Element("html", 0, False, 0)]
        self.text: list[str] = []
        self.links = 0
        position = 0
        for token in TOKEN.finditer(source):
            if token.start() > position:
                self._add(source[position: token.start()])
            position = token.end()
            if tag := token[3]:
                if token[2]:
                    self._close(tag.lower())
                else:
                    self._open(tag.lower(), token[4])
        self._add(source[position:])
        self._end_block()

    def _add(self, text: str) -> None:
        if not self.stack[-1].removed:
            self.text.append(text)
            if self.links:
                self.nodes[self.stack[-1].path].linked += len(text)

    def _end_block(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            self.text = []
            if text:
                top = self.stack[-1]
                node = self.nodes[top.path]
                node.content += _number(DIGITS.sub("0", text))
                node.chars += len(text)
                self.blocks.append((top.depth, text))

    def _drop(self, size: int) -> None:
        if any(e.tag not in INLINE for e in self.stack[size:]):
            self._end_block()
        self.links -= sum(e.tag == "a" for e in self.stack[size:])
        del self.stack[size:]

    def _close(self, tag: str) -> None:
        if tag == "br":
            self.text.append(" ")
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return self._drop(i)

    def _open(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE:
            self._end_block()
            for ended, within in (ENDS_P, ENDS.get(tag, ((), ()))):
                for i in range(len(self.stack) - 1, 0, -1):
                    if self.stack[i].tag in ended:
                        self._drop(i)
                        break
                    if self.stack[i].tag in within:
                        break
        above = self.stack[-1]
        names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)] if attributes else []
        words = {w.lower() for _, value in names for w in WORD.findall(value)}
        depth = above.depth
        if tag == "article":
            depth = 2
        elif not depth and (tag == "main" or any(
                name in ("id", "role", "itemprop") and value.lower() in MAIN_WORDS for name, value in names)):
            depth = 1
        removed = (above.removed or tag in SKIPPED or not SKIPPED_WORDS.isdisjoint(words)
                   or not depth and (tag in HEADERS or not HEADERS.isdisjoint(words))
                   or bool(attributes) and HIDDEN.search(attributes) is not None)
        self.links += tag == "a"
        if tag in INLINE or removed:
            # A removed element must not end up in the block before it, nor its path in the tree.
            self.stack.append(Element(tag, above.path, removed, depth))
            return
        label = " ".join([tag, *(DIGITS.sub("0", value) for name, value in names if name != "itemprop")])
        if tag not in SERIES:
            above.series[label] = nth = above.series.get(label, 0) + 1
            label = f"{label} {nth}"
        path = _number(label, above.path)
        parent = self.nodes[above.path]
        if label != parent.last:
            parent.shape, parent.last = _number(label, parent.shape), label
        if path not in self.nodes:
            root = path if depth > above.depth else parent.root
            self.nodes[path] = Node(above.path, root, depth, tag in HEADINGS)
        self.stack.append(Element(tag, path, path in self.removed, depth))

    def main_text(self) -> str:
        """All blocks of the page's articles, or of its main element, or of the page."""
        deepest = max((depth for depth, _ in self.blocks), default=0)
        return " ".join(text for depth, text in self.blocks if depth == deepest)

    def measured(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Path, root, content, shape, characters and linked characters of all nodes with text that
        the main text could come from; headings belong to what follows them and are left out."""
        deepest = max((depth for depth, _ in self.blocks), default=0)
        for path, node in reversed(self.nodes.items()):
            if node.parent >= 0:
                above = self.nodes[node.parent]
                above.content += node.content
                above.chars += node.chars
                above.linked += node.linked
                above.shape = (above.shape * 31 + node.shape) & 0xFFFFFFFFFFFFFFFF
            if node.chars and node.depth == deepest and not node.heading:
                yield path, node.root, node.content & 0xFFFFFFFFFFFFFFFF, node.shape, node.chars, min(node.linked, node.chars)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "path", "root", "content", "shape", "chars", "linked"]
    kinds = [pa.string()] + [pa.int64()] * 6
    for batch in batches:
        rows = [
            (host, *map(_signed, node))
            for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
            for node in Page(source or "").measured()
        ]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _entropy(nodes: DataFrame, value: str) -> DataFrame:
    """Per node the entropy of ``value`` over its pages, between 0 and 1."""
    pages = F.col("pages").cast("double")
    counts = nodes.groupBy("host", "path", "root", value).agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    merged = counts.groupBy("host", "path", "root").agg(
        F.sum("pages").alias("pages"), F.sum(pages * F.log(pages)).alias("same"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("same") / (pages * F.log(pages))).otherwise(1.0)
    return merged.select("host", "path", "root", "pages", entropy.alias(f"{value}_entropy"), "chars", "linked")


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged tree of every host: one row per ``host`` and ``path`` with the number of ``pages`` that have it and
    its ``importance``. ``pages`` has the columns ``host`` and ``html``."""
    nodes = stage(pages.select("host", "html").mapInArrow(
        _measure, "host string, path long, root long, content long, shape long, chars long, linked long"), "page-nodes")
    shapes = _entropy(nodes, "shape").select("host", "path", "root", "shape_entropy")
    both = _entropy(nodes, "content").join(shapes, ["host", "path", "root"])
    # Outside of articles, lists of links are menus even where they change.
    links = F.when(F.col("root") == 0, F.col("linked") / F.col("chars")).otherwise(0.0)
    importance = F.greatest("content_entropy", "shape_entropy") * (1 - links)
    return both.select("host", "path", "root", "pages", importance.alias("importance"))


def _low_branches(tree: DataFrame) -> DataFrame:
    """Per host the branches to remove."""
    around = tree.where("path = root").select("host", "root", F.col("importance").alias("around"))
    low = tree.where((F.col("path") != F.col("root")) & (F.col("pages") >= LEAST_PAGES)).join(around, ["host", "root"])
    return low.where(F.col("importance") < LEAST_IMPORTANCE * F.col("around")).groupBy("host").agg(
        F.collect_list("path").alias("removed"))


def host_of(url: Column) -> Column:
    """The host in lower case without port; empty if the address has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id, its address and the main ``text`` of its html.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. The text is empty if the page is null, empty or has no main text.
    Pages without a host share one tree. Repeated rows are returned repeatedly, each with its text; other
    columns are not returned."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    low = stage(_low_branches(style_tree(rows)).withColumn("salt", salts), "removed-branches")
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    joined = salted.join(low, ["host", "salt"], "left").select("id", "url", "html", "removed")

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = pages.sparkSession.createDataFrame([], joined.schema).select("id", "url", F.lit("").alias("text")).schema
    arrow = to_arrow_schema(schema)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                Page(source or "", frozenset(path & 0xFFFFFFFFFFFFFFFF for path in removed or ())).main_text()
                for source, removed in zip(batch["html"].to_pylist(), batch["removed"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], schema=arrow)

    return joined.mapInArrow(step, schema).withColumnsRenamed({"id": id_col, "url": url_col})


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
