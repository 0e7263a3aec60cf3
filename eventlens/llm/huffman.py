"""Canonical, length-limited Huffman coding of token ids in arrays.

Codes have at most 16 bits, so one table lookup decodes a symbol. A block
stores the bit offset of every 256th symbol; decoding advances all these
places together, one symbol each at a time.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
CHECKPOINT = 256


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol that minimize the coded size under ``MAX_BITS``; 0 where unused.

    Package-merge: pairs of the cheapest items are merged with the symbols
    once per bit of length; how often a symbol is taken gives its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << MAX_BITS:
        raise ValueError(f"{len(used)} symbols do not fit codes of {MAX_BITS} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(MAX_BITS):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(np.cumsum(order < len(weights)))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for symbols in reversed(levels):
        if not take:
            break
        from_symbols = int(symbols[take - 1])
        lengths[used[:from_symbols]] += 1
        take = 2 * (take - from_symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols in code order, their codes aligned to the left of 16 bits)."""
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.lexsort((symbols, lengths[symbols]))]
    size = np.int64(1) << (MAX_BITS - lengths[symbols].astype(np.int64))
    return symbols, np.cumsum(size) - size


class Coder:
    """Encodes and decodes blocks of ids with one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        symbols, codes = canonical_codes(lengths)
        self._codes = np.zeros(len(lengths), np.int64)
        self._codes[symbols] = codes
        size = np.int64(1) << (MAX_BITS - self.lengths[symbols])
        self._symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self._symbol[: size.sum()] = np.repeat(symbols, size)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """(coded bytes, bit offset of every ``CHECKPOINT``-th id)."""
        bits = self.lengths[ids]
        end = np.cumsum(bits)
        start = end - bits
        shifted = self._codes[ids] << (16 - (start & 15))
        size = int(end[-1] + 15) // 16 + 2 if len(ids) else 2
        # No two codes share a bit, so sums put them together; they stay exact in doubles.
        words = np.bincount(start >> 4, shifted >> 16, size) + np.bincount((start >> 4) + 1, shifted & 0xFFFF, size)
        return words.astype(">u2").tobytes(), start[::CHECKPOINT]

    def decode(self, data: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        words = np.frombuffer(data, ">u2").astype(np.int64)
        pairs = (words[:-1] << 16) | words[1:]
        out = np.zeros((CHECKPOINT, len(offsets)), np.uint32)
        at = offsets.astype(np.int64)
        last = count - CHECKPOINT * (len(offsets) - 1)
        for i in range(min(CHECKPOINT, count)):
            if i == last:  # the last stretch may be shorter
                at = at[:-1]
            found = self._symbol[(pairs[at >> 4] >> (16 - (at & 15))) & 0xFFFF]
            out[i, : len(at)] = found
            at = at + self.lengths[found]
        return out.T.reshape(-1)[:count]
