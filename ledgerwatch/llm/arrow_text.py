"""Vectorised word and span work on Arrow batches of text.

Tasks receive documents as Arrow batches.  The helpers here treat all texts of a
slice of a batch as one byte array with row offsets, so that finding words or
hashing millions of spans costs a few NumPy passes instead of a Python loop.
A word is a run of bytes other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so they have inverses modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text (a longer text stands alone)."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if row > first and total + size > max_bytes:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += size
    if len(sizes):
        yield batch.slice(first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each row (one more than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """Byte spans of all words, the row each belongs to, and the words of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    per_row: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> Words:
    """Maximal runs of bytes that ``separators`` (a flag for each byte value) doesn't mark."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    per_row = np.diff(np.searchsorted(start, offsets))
    return Words(start, end, np.repeat(np.arange(len(per_row)), per_row), per_row)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power_table(size: int, variant: int) -> tuple[np.ndarray, np.ndarray]:
    known = _powers.get(variant)
    if known is None or len(known[0]) < size:
        base = _MULTIPLIERS[variant]
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(max(size, 1024), factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        known = _powers[variant] = (tables[0], tables[1])
    return known


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, variant: int = 0) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span, from one running sum.

    Equal contents give equal hashes wherever they stand.  The two variants are
    independent, so together they make a 128-bit key.
    """
    powers, inverse = _power_table(len(values) + 1, variant)
    terms = mix(values.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D + variant))
    terms *= powers[:len(values)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def hash_words(data: np.ndarray, words: Words, variant: int = 0) -> np.ndarray:
    return hash_spans(data, words.start, words.end, variant)


def row_windows(words: Words, size: int) -> np.ndarray:
    """Indexes of the words that start a window of ``size`` words within their row."""
    if len(words.row) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.row[:len(words.row) - size + 1] == words.row[size - 1:])


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's range of offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys found more than once, and of those that follow an equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_ = later.copy()
    any_[order[:-1]] |= same
    return any_, later
