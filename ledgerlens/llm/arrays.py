"""Words, windows and their hashes for whole batches of texts, as numpy arrays.

Texts lie end to end in one byte array; `offsets` has the start of each text
and, last, the end. A word is a run of bytes other than ASCII white space. All
hashes depend on content alone, so equal strings get equal hashes in every task.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, 2 * len(_powers[k])), base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class Spans:
    """Hashes of any slices of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        power, self._inverse = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the `size` values from each position that has so many."""
        n = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def byte_spans(data: np.ndarray) -> Spans:
    return Spans(_BYTE_VALUES[data])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and their offsets; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with half a MB of text (or one longer text),
    so that the arrays made from a block stay small: (rows, bytes, offsets)."""
    try:
        yield from _text_blocks(batches, column)
    finally:
        _give_back_memory()


def _give_back_memory() -> None:
    """Python workers wait for their next task with the memory of the last one; let
    the executor have what is free."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            own = offsets[row : end + 1]
            yield batch.slice(row, end - row), data[own[0] : own[-1]], own - own[0]
            row = end


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return ~_WHITE[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and in all)."""
    inside = in_words(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of words before each text (and in all)."""
    starts, ends, before = word_bounds(data, offsets)
    return byte_spans(data).hashes(starts, ends), before


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, leaving every other byte."""
    return data + (np.uint8(32) * ((data >= 65) & (data <= 90)))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the `size` values from each position that has so many."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `length` positions lie in at least one of the spans."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    return np.cumsum(edges[:-1]) > 0


def signed(h: np.ndarray) -> np.ndarray:
    """Hashes as the 64-bit integers that Spark has."""
    return h.view(np.int64)
