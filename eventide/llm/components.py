"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between long ids: every linked ``node`` with its ``component``,
    the smallest id that it can reach.

    Each round first links every node's larger neighbours to its smallest neighbour and then
    its smaller ones; both keep components whole and halve their depth. Links stay at most as
    many as at first, and each round is staged, so rounds do not pile up in one plan.
    """
    links = stage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The link from a node to its own smallest neighbour stays.
        own = low.where("low < a").select("a", F.col("low").alias("b"))
        large = large.union(own).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = stage(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
            .union(low.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
