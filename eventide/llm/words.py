"""Words of Arrow text columns, found with a few passes over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACES = b" \t\n\x0b\x0c\r"
# Text taken up at once, so that a batch of very long texts is never split into words as a whole.
SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Words:
    """All words of a column in reading order."""

    text: pa.StringArray
    row: np.ndarray  # row of the column that holds the word
    piece: np.ndarray  # grows where a break or a new row stands before the word
    bounds: np.ndarray  # where the words of each row begin, and the number of words


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, spaces: bytes = ASCII_SPACES, breaks: bytes = b"",
                lower: bool = False) -> Words:
    """Split every text at the characters of ``spaces`` and ``breaks`` (ASCII) into non-empty
    words; a null text has none. With ``lower``, A-Z are lower-cased."""
    texts = pc.fill_null(texts, "")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    first = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first[0]: first[-1]] if len(texts) else np.zeros(0, np.uint8)
    first = first - first[0]
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = 1, 2
    kind = kinds[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = first[:-1][first[:-1] < first[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside])))
    row = np.searchsorted(first, starts, "right") - 1
    piece = row + np.searchsorted(np.flatnonzero(kind == 2), starts)
    return Words(words, row, piece, np.searchsorted(starts, first))
