"""Texts of an Arrow column as byte arrays, cut into words and hashed in bulk.

Spark hands a task its rows in Arrow batches. The helpers here look at many
texts at once through numpy, in slices of a few megabytes, so memory stays
bounded whatever the number and length of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2 << 20
LONG_WORD = 128
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2 ** 64 - 1], dtype=np.uint64)

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) of a string column holding about ``size`` bytes each, one row at least."""
    offsets = _offsets(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end
        first = end


def as_strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of large strings without nulls (null counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column's texts, one after another, and where each text begins and the last ends."""
    offsets = _offsets(column)
    data = column.buffers()[2] if len(column) else None
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data``, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, first: int, count: int) -> tuple[bytes, ...]:
        return tuple(self.data[a:b].tobytes() for a, b in
                     zip(self.starts[first:first + count], self.ends[first:first + count]))


def words_of(column: pa.Array, letters: np.ndarray) -> Words:
    """Lower-case A-Z and cut every text into maximal runs of the bytes that ``letters`` accepts."""
    raw, offsets = text_bytes(column)
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    data[:len(raw)] = LOWER[raw]
    inside = letters[data[:len(raw)]]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(data, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    at, open_ = 0, np.flatnonzero(lengths <= LONG_WORD)
    while len(open_):
        left = np.minimum(lengths[open_] - at, 8)
        value = eights[starts[open_] + at] & _MASKS[left]
        hashes[open_] = mix(hashes[open_] * np.uint64(0x9E3779B97F4A7C15) + value)
        at += 8
        open_ = open_[lengths[open_] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return hashes


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words, by its first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i:len(hashes) - size + 1 + i]
    return mix(total)
