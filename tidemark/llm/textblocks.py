"""Whole Arrow text columns as NumPy arrays: bytes, word boundaries, hashes.

Tasks work on *blocks*: a few documents whose UTF-8 bytes lie back to back in
one array, with the offset of each document.  A block holds about
``BLOCK_BYTES`` bytes (or one longer document), so a task's memory does not
depend on the Arrow batch size.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Words end at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE_ENDS = np.ones(256, dtype=bool)
WHITE_SPACE_ENDS[[0x20, *range(0x09, 0x0E)]] = False

#: Words hold ASCII digits, lower-case ASCII letters and every character beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[0x30:0x3A] = LETTERS_AND_DIGITS[0x61:0x7B] = LETTERS_AND_DIGITS[0x80:] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes back to back, and the n + 1 offsets of its rows."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``BLOCK_BYTES`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of the documents' words."""
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(1 << bits, base, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHasher:
    """64-bit hashes of spans of one byte array, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(max(20, int(len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of one set of spans (see :class:`SpanHasher`)."""
    return SpanHasher(data)(starts, ends)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(words: np.ndarray, word_offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the n + 1 offsets of the documents' runs.

    A document of fewer than ``k`` words has its whole sequence as its one
    run; a document without words has none.
    """
    counts = np.diff(word_offsets)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    run_offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(run_offsets[-1]) + np.repeat(word_offsets[:-1] - run_offsets[:-1], runs)
    length = np.minimum(np.repeat(counts, runs), k)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for j in range(k):
        total = mix(total) + np.where(j < length, padded[at + j], np.uint64(0))
    return mix(total), run_offsets


def shingle_sets(column: pa.Array, k: int) -> list[np.ndarray]:
    """Per document, the sorted distinct hashes of its runs of ``k`` lower-cased words."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, word_offsets = word_bounds(data, offsets, WHITE_SPACE_ENDS)
    runs, run_offsets = shingle_hashes(span_hashes(data, starts, ends), word_offsets, k)
    return [np.unique(runs[a:b]) for a, b in zip(run_offsets[:-1], run_offsets[1:])]


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Unicode code points of UTF-8 bytes, and the n + 1 offsets of the rows in them."""
    first = (data & 0xC0) != 0x80
    at = np.flatnonzero(first)
    points = data[at].astype(np.uint32)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    for least, most, lead_bits, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xF7, 0x07, 3)):
        wide = np.flatnonzero((points >= least) & (points <= most) & (points == data[at]))
        value = points[wide] & lead_bits
        for j in range(1, more + 1):
            value = (value << 6) | (padded[at[wide] + j] & 0x3F)
        points[wide] = np.minimum(value, 0x10FFFF) | np.uint32(1 << 31)
    return points & np.uint32(0x7FFFFFFF), np.concatenate([[0], np.cumsum(first)])[offsets]
