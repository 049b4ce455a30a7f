"""Packing tokenized documents into fixed-length training sequences, best fit decreasing.

A document longer than the sequence length is first cut into full sequences; its remainder
and all shorter documents are packed by decreasing length, each into the open sequence with
the least room that still holds it. A segment tree over the remaining capacities finds that
sequence in O(log capacity) steps. Only overlong documents are ever cut.

Every Spark partition packs its own documents in pools of bounded size, and sequences stay
open from one pool to the next, so memory does not grow with the data and no shuffle is
needed. A null or empty text is one end id. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import read_table
from eventide.llm.tokens import default_tokenizer, word_tokenizer

# Ids held back in a task until they are packed (32 MB).
POOL_IDS = 8_000_000


class OpenSequences:
    """Open sequences by remaining capacity, with a search tree over the capacities."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.started = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that some sequence has."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into its best sequence; returns that sequence and the offset there."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.started
            self.started += 1
        else:
            sequence = self.open[room].pop()
            self._count(room, -1)
        if left := room - length:
            self.open[left].append(sequence)
            self._count(left, 1)
        return sequence, self.capacity - room


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int, schema: pa.Schema,
          pool_ids: int) -> Iterator[pa.RecordBatch]:
    tokenizer, sequences = word_tokenizer(path), OpenSequences(capacity)
    base = TaskContext.get().partitionId() << 40
    pool: list[tuple] = []
    held = 0

    def packed() -> pa.RecordBatch:
        pool.sort(key=lambda piece: -piece[2])
        at = [sequences.place(piece[2]) for piece in pool]
        columns = [*zip(*pool), [base + s for s, _ in at], [offset for _, offset in at]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema
        )

    for batch in batches:
        # Few texts at a time, so that ids of many long texts are never held at once.
        for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            ids, bounds = tokenizer.encode(part["text"])
            data = ids.astype("<u4", copy=False)
            for doc, begin, end in zip(part["id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for start in range(begin, end, capacity):
                    stop = min(start + capacity, end)
                    pool.append((doc, start - begin, stop - start, data[start:stop].tobytes(), end - begin))
            held += len(ids)
            if held >= pool_ids:
                yield packed()
                pool.clear()
                held = 0
    if pool:
        yield packed()


def pack(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None,
         id_col: str = "doc_id", text_col: str = "text", pool_ids: int = POOL_IDS) -> DataFrame:
    """One row per piece: the document, the piece's ``start`` and ``length`` in its ids, the
    ``ids`` (little-endian unsigned 32-bit), the document's ``doc_tokens``, and the piece's
    ``sequence_id`` and ``offset`` there. A sequence is padded to ``capacity`` when it is
    read, unless its length is a power of two."""
    path = tokenizer or default_tokenizer()
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    packed = rows.mapInArrow(lambda batches: _pack(batches, path, capacity, arrow, pool_ids), schema)
    return packed.withColumnRenamed("id", id_col)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 ids, with a checksum of the
    ids of each piece."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )
