"""Arrow text columns as numpy arrays, in blocks of bounded size, and vectorised word hashing.

Operators that read every byte of a corpus run inside ``mapInArrow`` and work
on the raw UTF-8 buffer of a batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
LEAN_BYTES = 1 << 20  # for steps that hold many arrays of 64-bit numbers as long as the text


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the incoming batches that hold at most ``limit`` text bytes, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the ``rows + 1`` offsets into them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    return _powers(1 << max(16, (n - 1).bit_length()), base)[:n]


@lru_cache(maxsize=1)
def all_codes() -> np.ndarray:
    """A 64-bit odd code for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; a run ends where the next one starts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(all_codes()[data] * powers(len(data)), starts)
    return mix(sums * powers(len(data), pow(BASE, -1, 1 << 64))[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; A-Z are read as a-z."""
    codes = all_codes().copy()
    codes[65:91] = codes[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data) or 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, pow(BASE, -1, 1 << 64))[starts])


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A 64-bit code for each byte; letters A-Z share the codes of a-z, bytes outside words are 0."""
    codes = all_codes().copy()
    codes[65:91] = codes[97:123]
    outside = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
    codes[outside] = 0
    return codes


@dataclass
class Words:
    """Words of a block of texts: runs of digits, ASCII letters and non-ASCII characters, A-Z read as a-z."""

    hashes: np.ndarray  # uint64, one per word, in text order
    starts: np.ndarray  # byte where each word starts
    first: np.ndarray  # rows + 1 offsets of each row's words

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash all words of a block without leaving numpy."""
    codes = _byte_codes()[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64))
    codes *= powers(len(data))
    hashes = np.add.reduceat(codes, starts) * powers(len(data), pow(BASE, -1, 1 << 64))[starts]
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets))
