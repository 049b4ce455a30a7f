"""Cutting a corpus into shards of nearly equal bytes with a k-d tree over metadata.

The tree splits the documents recursively: each node takes the dimension along which its
documents spread widest, relative to the whole corpus, and cuts at the weighted median in
bytes (or, for an odd number of shards, at the matching quantile), until every leaf has its
target size. Shards therefore hold documents of similar shape.

All nodes of a level are cut together. A cut is found by counting bytes in a fixed number of
bins per node and then refining inside the bin that holds the median, so only bins times nodes
numbers ever reach the driver. Documents with equal values are ordered by the hash of their
text and then of their id. The cut falls between two texts as soon as it is within the
tolerance, so equal texts stay together unless their group is larger than the tolerance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import read_table, stage, text_of

BINS = 4096
RECORD_BYTES = 16  # what a document takes besides its text


def _shape(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Size, checksum and the tree's dimensions: bytes, and code points per line."""
    text = text_of(text_col)
    lines = F.regexp_count(text, F.lit("\n")) + 1
    return docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.octet_length(text).cast("long").alias("d0"),
        (F.length(text) / lines).cast("long").alias("d1"),
        F.xxhash64(text).alias("t0"),
        F.xxhash64(F.col(id_col), F.lit(1)).alias("t1"),
    )


def _cuts(rows: DataFrame, dims: dict[int, str], shares: dict[int, float], tolerance: int) -> dict[int, tuple]:
    """For each node the boundary (value, text hash, id hash) below which its left part lies."""
    names = sorted(set(dims.values()))
    value = reduce(lambda so, n: F.when(F.array_contains(
        F.array(*(F.lit(k) for k, d in dims.items() if d == n)), F.col("node")), F.col(n)).otherwise(so), names, F.lit(None).cast("long"))
    rows = rows.where(F.col("node").isin(*dims)).select("node", "size", value.alias("k0"), F.col("t0").alias("k1"), F.col("t1").alias("k2"))
    totals = {r["node"]: r for r in rows.groupBy("node").agg(
        F.sum("size").alias("all"), F.min("k0").alias("low"), F.max("k0").alias("high")).collect()}
    state = {n: {"key": 0, "fixed": [], "low": r["low"], "high": r["high"], "need": shares[n] * r["all"]} for n, r in totals.items()}
    done: dict[int, tuple] = {}
    while state:
        # Rows of a node that agree with what is fixed of its boundary, in bins of the next part.
        active = None
        for node, s in state.items():
            key = F.col(f"k{s['key']}")
            width = max(-(-(s["high"] - s["low"] + 1) // BINS), 1)
            inside = (F.col("node") == node) & key.between(s["low"], s["high"])
            for i, v in enumerate(s["fixed"]):
                inside &= F.col(f"k{i}") == v
            # Decimals, as differences of 64-bit hashes overflow a long.
            at = F.floor((key.cast("decimal(20,0)") - F.lit(s["low"]).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)")).cast("int")
            active = F.when(inside, at) if active is None else active.when(inside, at)
        bins: dict[int, list] = {}
        for r in rows.withColumn("bin", active).where("bin is not null").groupBy("node", "bin").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n"),
            *(f(F.col(f"k{i}")).alias(f"{name}{i}") for i in range(3) for name, f in (("low", F.min), ("high", F.max))),
        ).collect():
            bins.setdefault(r["node"], []).append(r)
        for node, s in list(state.items()):
            before, found = 0, sorted(bins[node], key=lambda r: r["bin"])
            for r in found:
                if before + r["bytes"] >= s["need"] or r is found[-1]:
                    break
                before += r["bytes"]
            short, over = s["need"] - before, before + r["bytes"] - s["need"]
            low, high = r[f"low{s['key']}"], r[f"high{s['key']}"]
            if min(short, over) <= tolerance or r["n"] == 1:
                # Cut on the nearer side of this bin.
                done[node] = (*s["fixed"], low if short <= over else high + 1)
                del state[node]
                continue
            s["need"] = short
            # All rows of the bin are equal so far: go on with the next part.
            while low == high and s["key"] < 2:
                s["fixed"].append(low)
                s["key"] += 1
                low, high = r[f"low{s['key']}"], r[f"high{s['key']}"]
            if low == high:
                done[node] = (*s["fixed"], low)
                del state[node]
            s.update(low=low, high=high)
    return done


def _below(dim: str, cut: tuple) -> Column:
    """Whether a row lies before the boundary in the order (value, text hash, id hash)."""
    keys, test = (dim, "t0", "t1"), F.lit(False)
    for i in reversed(range(len(cut))):
        edge = F.lit(cut[i]).cast("decimal(20,0)")
        test = (F.col(keys[i]) < edge) | ((F.col(keys[i]) == edge) & test)
    return test


def shard(docs: DataFrame, shards: int = 40, tolerance: float = 0.002, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Per document (``id``) its ``size``, text checksum ``crc``, ``shard`` and ``slot`` there,
    counted from 0 without gaps. Each cut is within ``tolerance`` of a shard's target size
    where documents allow it. Null texts count as empty."""
    rows = stage(_shape(docs, id_col, text_col), "document-shapes").withColumn("node", F.lit(0))
    whole = rows.agg(F.sum("size").alias("size"), *(F.stddev(d).alias(d) for d in ("d0", "d1"))).first()
    allowed = int(tolerance * (whole["size"] or 0) / shards)
    # A node is named by its first shard and counts the shards below it.
    nodes = {0: shards}
    while any(n > 1 for n in nodes.values()):
        split = [k for k, n in nodes.items() if n > 1]
        spreads = rows.where(F.col("node").isin(*split)).groupBy("node").agg(*(F.stddev(d).alias(d) for d in ("d0", "d1"))).collect()
        dims = {r["node"]: max(("d0", "d1"), key=lambda d: (r[d] or 0) / (whole[d] or 1)) for r in spreads}
        cuts = _cuts(rows, dims, {k: (nodes[k] // 2) / nodes[k] for k in dims}, allowed)
        node = F.col("node")
        for k, cut in cuts.items():
            node = F.when((F.col("node") == k) & ~_below(dims[k], cut), k + nodes[k] // 2).otherwise(node)
        rows = stage(rows.withColumn("node", node.cast("int")), "document-shapes")
        for k in split:
            nodes[k + nodes[k] // 2] = nodes[k] - nodes[k] // 2
            nodes[k] //= 2
    return _with_slots(rows.withColumnRenamed("node", "shard"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the documents of each shard, without bringing a shard into one task: they are
    numbered inside many small groups, which begin where the groups before them end."""
    groups = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8)
    rows = rows.withColumn("part", F.pmod("t1", F.lit(groups)))
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("t1", "id", "t0"))
    return rows.withColumn("slot", inside - 1).join(begins, ["shard", "part"]).select(
        "id", "size", "crc", F.col("shard").cast("int").alias("shard"), (F.col("slot") + F.col("begin")).cast("long").alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shard(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
