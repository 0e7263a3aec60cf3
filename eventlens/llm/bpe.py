"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of any byte prefix ends with exactly one token that can follow
the encoding of the rest. Storing that token for every prefix gives the
encoding by walking back from the end, takes appended bytes without touching
what is stored, and needs only the stretch around an edit to be computed anew.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.pieces import PieceEncoder
from eventlens.llm.staging import map_texts, prepare_workers
from eventlens.sources.tables import read_table

NEVER = 1 << 62


class Vocabulary:
    """Token ranks of a byte-level BPE, with the merge that forms each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        endings: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                endings.setdefault(token[-3:], set()).add(len(token))
        # Lengths that a token with these last three bytes can have, longest first.
        self.sizes = {ending: (*sorted(sizes, reverse=True), 2, 1) for ending, sizes in endings.items()}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms ``token``; (-1, -1) for one byte.

        None if merging never forms it, so it stands only for a whole piece.
        """
        if token not in self._halves:
            data = self.tokens[token]
            found = (-1, -1) if len(data) == 1 else None
            for cut in range(1, len(data)):
                left, right = self.ranks.get(data[:cut]), self.ranks.get(data[cut:])
                if left is None or right is None or not self.halves(left) or not self.halves(right):
                    continue
                if max(self.merged_at(left), self.merged_at(right)) < token and self._stable(left, right, token):
                    found = (left, right)
                    break
            self._halves[token] = found
        return self._halves[token]

    def merged_at(self, token: int) -> int:
        return token if len(self.tokens[token]) > 1 else -1

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        key = (left, right)
        if key not in self._fits:
            if len(self._fits) > 2_000_000:
                self._fits.clear()
            self._fits[key] = self._stable(left, right, NEVER)
        return self._fits[key]

    def _stable(self, left: int, right: int, before: int) -> bool:
        """Undo merges at the border, newest first, looking for an earlier one across it."""
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            left_at, right_at = self.merged_at(left), self.merged_at(right)
            if left_at < 0 and right_at < 0:
                return True
            if left_at > right_at:
                before, left = left, self.halves(left)[1]
            else:  # of equal merges the leftmost comes first, so one across wins a tie
                before, right = right + 1, self.halves(right)[0]

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token gives that token."""
        return self.encode_all([piece])[0]

    def encode_all(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece, taken in sorted order to share what equal beginnings store."""
        found: list[list[int]] = [[]] * len(pieces)
        prefixes = PrefixTokens(self)
        for i in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[i]
            whole = self.ranks.get(piece)
            if whole is None:
                prefixes.turn_into(piece)
                found[i] = prefixes.ids()
            else:
                found[i] = [whole]
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTokens:
    """One piece's bytes with the last token of every prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = b""
        self._last: list[int] = [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        words, data, last = self._vocabulary, self.data, self._last
        for size in words.sizes.get(data[max(0, end - 3) : end], (2, 1)):
            start = end - size
            token = words.ranks.get(data[start:end]) if start >= 0 else None
            if token is not None and words.halves(token) and (not start or words.follows(last[start], token)):
                return token
        raise ValueError(f"no token for byte {data[end - 1]}")

    def turn_into(self, data: bytes) -> None:
        """Hold ``data`` instead, keeping what belongs to a common beginning."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        del self._last[same + 1 :]
        self.data = data[:same]
        self.append(data[same:])

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        begin = len(self.data)
        self.data += data
        for end in range(begin + 1, len(self.data) + 1):
            self._last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes start to end; return the prefixes computed anew.

        Behind the edit, computing stops once as many tokens in a row as the
        longest token has bytes equal those from before.
        """
        old = self._last[end + 1 :]
        self.data = self.data[:start] + data + self.data[end:]
        del self._last[start + 1 :]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            self._last.append(self._last_token(at))
            behind = at - start - len(data) - 1
            same = same + 1 if behind >= 0 and self._last[-1] == old[behind] else 0
            if same >= self._vocabulary.longest:
                self._last += old[behind + 1 :]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self._last[end])
            end -= len(self._vocabulary.tokens[found[-1]])
        return found[::-1]


@functools.cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.load(path)


@functools.cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(_vocabulary(path).encode_all)


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each whole text, without special tokens.

    ``ranks_path`` names a rank file that every worker can open. Null and
    empty texts get an empty list; malformed UTF-8 is read as U+FFFD.
    """

    def start():
        encoder = _encoder(ranks_path)

        def compute(texts):
            found, offsets = encoder.ids(texts)
            return [pa.ListArray.from_arrays(offsets.astype(np.int32), found.astype(np.int32))]

        return compute

    return map_texts(df, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], start, keep_text)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; a null list gives no bytes."""
    prepare_workers(df.sparkSession)
    kept = [c for c in df.columns if c != decoded]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(decoded, T.BinaryType())])
    at = [df.columns.index(c) for c in kept]
    ids_at = df.columns.index(ids)

    def run(batches):
        vocabulary = _vocabulary(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                data = [vocabulary.decode(x or []) for x in part.column(ids_at).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in at] + [pa.array(data, pa.binary())], schema.names)

    return df.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(decode_ids(encode_texts(docs, path, keep_text=False), path))


def token_digests(df: DataFrame) -> DataFrame:
    """Per document: token count, SHA-256 of its ids as decimal text and of the decoded bytes."""
    return df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
