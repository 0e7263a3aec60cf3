"""Byte-level tokenizer pieces: splitting whole slices of text at once.

Byte-level BPE vocabularies encode each match of a split pattern on its own:
contractions, runs of letters, digits or other signs with at most one space
before them, and white space. The pattern depends only on character classes,
so the cuts are found with array operations, and each distinct piece is
encoded once and remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from eventlens.llm.bytetext import RangeHash, Texts, mix, text_slices

# The pattern that the splitter reproduces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGN, LETTER, NUMBER, SPACE = range(4)
STORED_BYTES = 24 << 20


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    import regex

    every = "".join(map(chr, range(0x110000)))
    table = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            table[match.start() : match.end()] = kind
    return table


def valid_utf8(texts: Texts) -> Texts:
    """The slice with malformed bytes replaced by U+FFFD, as decoders do."""
    rows = [texts.row_bytes(i).decode("utf-8", "replace").encode() for i in range(len(texts))]
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum([len(row) for row in rows], out=offsets[1:])
    return Texts(texts.first_row, offsets, np.frombuffer(b"".join(rows), np.uint8))


def piece_starts(texts: Texts, text: str) -> np.ndarray:
    """Byte positions at which the slice's pieces start."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    byte_at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    n = len(points)
    kind = character_classes()[points]
    row_start = np.zeros(n + 1, bool)
    row_start[np.searchsorted(byte_at, texts.offsets)] = True
    start = row_start[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a word is a piece of its own,
    # and a plain space joins the word.
    space = kind == SPACE
    last_space = space.copy()
    last_space[:-1] &= ~space[1:]
    last_space &= ~row_start[1:]
    start |= last_space
    joins = np.flatnonzero(last_space & (points == 32)) + 1
    start[joins] = False
    # Contractions take an apostrophe and one or two letters.
    quote = np.flatnonzero((points == 39) & start)
    quote = quote[quote + 1 < n]
    quote = quote[~row_start[quote + 1]]
    if len(quote):
        first = points[quote + 1]
        second = np.where(quote + 2 < n, points[np.minimum(quote + 2, n - 1)], 0)
        second[row_start[np.minimum(quote + 2, n)]] = 0
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e"))
        two |= (first == ord("l")) & (second == ord("l"))
        for found, length in ((quote[one], 2), (quote[two], 3)):
            start[found + 1] = False
            after = found + length
            after = after[after < n]
            start[after[(kind[after] == LETTER) | row_start[after]]] = True
    return byte_at[start]


class _Store:
    """Pieces met before with their ids, in a few flat arrays, found by their hashes."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)  # sorted
        self.entry = np.zeros(0, np.int64)  # where a key's piece stands in the order of arrival
        self.ids, self.id_ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.text, self.text_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def size(self) -> int:
        return self.ids.nbytes + self.text.nbytes + 32 * len(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which keys are known, entry of each)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.entry[at]

    def add(self, keys: np.ndarray, pieces: list[bytes], ids: Sequence[Sequence[int]]) -> None:
        """Take in new pieces; ``keys`` are sorted."""
        at = np.searchsorted(self.keys, keys)
        self.entry = np.insert(self.entry, at, np.arange(len(self.keys), len(self.keys) + len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        ends = np.cumsum([len(found) for found in ids])
        self.id_ends = np.append(self.id_ends, self.id_ends[-1] + ends)
        self.ids = np.append(self.ids, np.fromiter((i for found in ids for i in found), np.uint32, int(ends[-1])))
        self.text_ends = np.append(self.text_ends, self.text_ends[-1] + np.cumsum([len(piece) for piece in pieces]))
        self.text = np.append(self.text, np.frombuffer(b"".join(pieces), np.uint8))


def _same_bytes(one: np.ndarray, start: np.ndarray, end: np.ndarray, other: np.ndarray, other_start: np.ndarray, other_end: np.ndarray) -> bool:
    """Whether all ranges of one buffer equal their partners in the other."""
    length = end - start
    if not np.array_equal(length, other_end - other_start):
        return False
    before = np.cumsum(length) - length
    at = np.arange(int(length.sum()))
    return np.array_equal(one[at + np.repeat(start - before, length)], other[at + np.repeat(other_start - before, length)])


class PieceEncoder:
    """Encodes slices of texts, asking ``encode`` once for each distinct piece.

    ``encode`` takes a list of byte strings and returns their id lists. What it
    gave is kept in at most ``STORED_BYTES``; beyond, the memory starts anew.
    Pieces are told apart by hashes, and by their bytes where hashes agree.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._store = _Store()

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in order, row offsets into them)."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        try:
            text = texts.data.tobytes().decode()
        except UnicodeDecodeError:
            texts = valid_utf8(texts)
            text = texts.data.tobytes().decode()
        start = piece_starts(texts, text)
        end = np.append(start[1:], len(texts.data))
        distinct, first, which = np.unique(mix(RangeHash(texts.data).of(start, end)), return_index=True, return_inverse=True)
        entries = self._entries(texts.data, distinct, start[first], end[first])
        same = first[which]
        if entries is None or not _same_bytes(texts.data, start, end, texts.data, start[same], end[same]):
            flat, begin, count = self._one_by_one(texts.data, start, end)  # different pieces with one hash
        else:
            flat, begin = self._store.ids, self._store.id_ends[entries][which]
            count = self._store.id_ends[entries + 1][which] - begin
        total = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=total[1:])
        ids = flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], count)]
        return ids, total[np.searchsorted(start, texts.offsets)]

    def _entries(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray | None:
        """The stored entries of distinct pieces, new ones included; None if a stored piece only shares a hash."""
        known, entries = self._store.find(keys)
        ends = self._store.text_ends
        if not _same_bytes(data, start[known], end[known], self._store.text, ends[entries[known]], ends[entries[known] + 1]):
            return None
        if not known.all():
            if self._store.size() > STORED_BYTES:
                self._store, known = _Store(), np.zeros(len(keys), bool)
            pieces = [data[a:b].tobytes() for a, b in zip(start[~known].tolist(), end[~known].tolist())]
            self._store.add(keys[~known], pieces, self._encode(pieces))
            entries = self._store.find(keys)[1]
        return entries

    def _one_by_one(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
        distinct = list(dict.fromkeys(pieces))
        found = dict(zip(distinct, self._encode(distinct)))
        count = np.array([len(found[piece]) for piece in pieces])
        return np.array([i for piece in pieces for i in found[piece]], np.uint32), np.cumsum(count) - count, count


def encode_column(column: pa.Array, encoder: PieceEncoder) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """(slice, ids, row offsets) over a text column."""
    for texts in text_slices(column):
        yield texts, *encoder.ids(texts)
