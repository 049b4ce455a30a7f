"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in ascending document order, form one long row of ids that is cut
into sequences of equal length. Each output file is an Arrow IPC file whose batches hold two
fixed-size-list columns: ``ids`` and ``mask`` (false on the padding at the end of the file's
last sequence). The buffers are not compressed, so a reader can map the file into memory and
take any sequence from it without copying. Beside it lies an index file with the first id
and the number of ids of each document.

A file is written under a temporary name and then renamed, so a repeated task replaces its
own file and a reader never sees half of one.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import read_table, stage
from eventide.llm.tokens import default_tokenizer, word_tokenizer
from eventide.session import scratch_path

SEQUENCE = 2048
BATCH_SEQUENCES = 512


def arrow_uri(uri: str) -> str:
    """A folder's address as the Arrow library writes it: S3 has one scheme there, not Spark's three."""
    return re.sub(r"^s3[an]://", "s3://", uri)


class _File:
    """One Arrow file being written; the content appears under its name on close."""

    def __init__(self, uri: str, schema: pa.Schema):
        self.fs, self.path = pa.fs.FileSystem.from_uri(arrow_uri(uri))
        self.fs.create_dir(self.path.rpartition("/")[0])
        self.part = f"{self.path}.{uuid.uuid4().hex}"
        self.stream = self.fs.open_output_stream(self.part)
        self.writer = pa.ipc.new_file(self.stream, schema)

    def close(self) -> None:
        self.writer.close()
        self.stream.close()
        self.fs.move(self.part, self.path)


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """``ids`` as rows of ``length``, the last one padded with zeros under a false mask."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)],
        ["ids", "mask"],
    )


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    kind = np.uint16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    part = TaskContext.get().partitionId()
    name = f"{folder}/part-{part:06d}"
    tokens = docs = None
    rest, written = np.zeros(0, kind), 0
    for batch in batches:
        for some in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            ids, bounds = tokenizer.encode(some["text"])
            index = pa.RecordBatch.from_arrays(
                [some["id"], pa.array(written + bounds[:-1]), pa.array(np.diff(bounds))],
                ["id", "start", "n_tokens"],
            )
            if docs is None:
                tokens = _File(f"{name}.arrow", _sequences(rest, length).schema)
                docs = _File(f"{name}.index.arrow", index.schema)
            docs.writer.write_batch(index)
            written += len(ids)
            rest = np.concatenate((rest, ids.astype(kind)))
            full = len(rest) // (length * BATCH_SEQUENCES) * length * BATCH_SEQUENCES
            for at in range(0, full, length * BATCH_SEQUENCES):
                tokens.writer.write_batch(_sequences(rest[at : at + length * BATCH_SEQUENCES], length))
            rest = rest[full:].copy()
    if docs is not None:
        if len(rest):
            tokens.writer.write_batch(_sequences(rest, length))
        tokens.close()
        docs.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_tokens": [written]})


def write_token_files(docs: DataFrame, folder: str, length: int = SEQUENCE,
                      tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write ``docs`` below ``folder``, a URI that all executors reach. Returns one row per
    file: ``part``, ``name`` (without the suffix), ``n_tokens``, and ``before``, the number
    of ids in the files before it.

    Documents are ordered by id (null first; rows that share an id lie side by side). A null
    text is empty. An empty table writes no file."""
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    files = stage(
        rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
            lambda batches: _write(batches, folder, path, length),
            "part long, name string, n_tokens long",
        ),
        "token-files",
    )
    # One small row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for name, before in (
        pair for b in batches for pair in zip(b["name"].to_pylist(), b["before"].to_pylist())
    ):
        fs, path = pa.fs.FileSystem.from_uri(arrow_uri(f"{name}.arrow"))
        with fs.open_input_file(path) as tokens, fs.open_input_file(f"{path[:-6]}.index.arrow") as docs:
            sequences, rest, at = pa.ipc.open_file(tokens), np.zeros(0, np.uint32), 0
            index, follow = pa.ipc.open_file(docs), 0
            for i in range(index.num_record_batches):
                some = index.get_batch(i)
                starts, sizes = (np.asarray(some[c]) for c in ("start", "n_tokens"))
                end = int(starts[-1] + sizes[-1])
                parts = [rest]
                have = at + len(rest)
                while have < end:
                    batch = sequences.get_batch(follow)
                    ids = np.asarray(batch["ids"].flatten())[np.asarray(batch["mask"].flatten())]
                    parts.append(ids.astype("<u4"))
                    have, follow = have + len(ids), follow + 1
                row = np.concatenate(parts)
                data = memoryview(row).cast("B")
                crcs = [zlib.crc32(data[4 * (s - at) : 4 * (s - at + n)])
                        for s, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [some["id"].cast(id_type), pa.array(starts + before), some["n_tokens"],
                     pa.array(crcs, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )
                rest, at = row[end - at :], end


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read token files back: per document the number of ids before it, its own number of
    ids and their checksum."""
    arrow = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    # One task per file; the rows are tiny, so Spark would put all of them into one.
    return files.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        lambda batches: _read(batches, arrow),
        f"id {id_type}, start long, n_tokens long, ids_crc32 long",
    )


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read each document's extent and checksum back."""
    files = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"))
    return read_documents(files).withColumnRenamed("id", "doc_id")
