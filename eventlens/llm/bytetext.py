"""Vectorized hashing of UTF-8 text inside Spark tasks.

Texts arrive as Arrow columns, whose data and offset buffers NumPy reads
without a Python object per row. All hashes are polynomials modulo 2**64,
taken from prefix sums, so the hash of any byte range costs a few operations
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything but ASCII letters, digits and the bytes of other characters.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Texts:
    """Consecutive rows of a text column: their bytes and row offsets."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in slices of about ``max_bytes``; null reads as empty.

    A row is never divided: a text over ``max_bytes`` makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(n, max(row + 1, end))
        yield Texts(row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, kept for the next call."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = np.full(size, _BASE, np.uint64)
        _inverse_powers = np.full(size, _BASE_INVERSE, np.uint64)
        _powers[0] = _inverse_powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverse_powers, out=_inverse_powers)
    return _powers[:n], _inverse_powers[:n]


class RangeHash:
    """Hashes of any byte ranges of one buffer, from its prefix polynomial."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:-1], out=self._prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Raw hashes of the ranges [start, end)."""
        return (self._prefix[end] - self._prefix[start]) * self._inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """Raw hashes of every window of ``length`` bytes, by its start."""
        n = len(self._prefix) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self._prefix[length:] - self._prefix[:n]) * self._inverse[:n]


def word_spans(texts: Texts, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word: a run of bytes that ``between`` doesn't mark.

    Rows are counted within the slice; words never cross rows.
    """
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = offsets[1:-1]
    starts, ends = inside & ~before, before & ~inside
    crossing = cut[inside[cut] & before[cut]]
    starts[crossing] = True
    ends[crossing] = True
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(offsets, start, side="right") - 1


def lower_hash(texts: Texts) -> RangeHash:
    """Range hashes in which A-Z count as a-z."""
    return RangeHash(_LOWER[texts.data])


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every word between white space; A-Z count as a-z."""
    start, end, rows = word_spans(texts)
    return mix(lower_hash(texts).of(start, end)), rows


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``size`` words inside one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[i : i + n]
    whole = rows[:n] == rows[size - 1 :]
    return mix(total[whole]), rows[:n][whole]


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each row.

    A row of fewer than ``size`` words has its whole sequence as the one
    shingle; a row without words has none.
    """
    hashes, rows = words(texts)
    found, owners = shingles(hashes, rows, size)
    counts = np.bincount(rows, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    cuts = np.searchsorted(owners, np.arange(1, len(texts)))
    sets = [np.unique(part) for part in np.split(found, cuts)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[row : row + 1])
        for word in hashes[firsts[row] : firsts[row] + counts[row]]:
            total = mix(total * np.uint64(_BASE) + word)
        sets[row] = total
    return sets
