"""BPE encoding and token-id files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import bpe, huffman, idfiles, pieces
from eventlens.session import new_work_dir


@pytest.fixture(scope="module")
def folder() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_encoding_equals_library_and_decodes(docs, no_docs, texts, folder):
    import tiktoken

    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.Vocabulary.load(path).ranks
    library = tiktoken.Encoding("own", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_edits_give_the_same_tokens_as_encoding_anew(folder):
    vocabulary = bpe.Vocabulary.load(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(2)
    for _ in range(30):
        text = bytes(rng.choice(b"abcdeilnorst") for _ in range(600))
        prefixes = bpe.PrefixTokens(vocabulary, text[:500])
        prefixes.append(text[500:])
        at, new = rng.randrange(500), bytes(rng.choice(b"aeinst") for _ in range(rng.randrange(9)))
        prefixes.replace(at, at + 4, new)
        assert prefixes.data == text[:at] + new + text[at + 4 :]
        assert prefixes.ids() == bpe.PrefixTokens(vocabulary, prefixes.data).ids()


def test_id_files_hold_every_document_in_order(spark, docs, no_docs, texts, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    packed = idfiles.packed_ids(docs, path, end_id=2)
    rows = idfiles.read_id_files(idfiles.write_id_files(packed, new_work_dir(spark, "test-ids"))).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = idfiles.packed_ids(no_docs, path, end_id=2)
    assert idfiles.read_id_files(idfiles.write_id_files(empty, new_work_dir(spark, "test-ids"))).count() == 0


@pytest.mark.parametrize("used", [1, 2, 300, 20_000])
def test_codes_are_limited_and_reversible(used):
    rng = np.random.default_rng(used)
    ids = np.minimum(rng.zipf(1.3, 50_001) - 1, used - 1).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=used) * 10**6)
    assert lengths.max() <= huffman.MAX_BITS
    assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    coder = huffman.Coder(lengths)
    data, offsets = coder.encode(ids)
    assert (coder.decode(data, offsets, len(ids)) == ids).all()


def test_pieces_with_one_hash_keep_their_own_ids(folder):
    import tiktoken

    # Made-up words: the polynomial hash of this one and its mirror image in letters agree.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    vocabulary = bpe.Vocabulary.load(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder = pieces.PieceEncoder(vocabulary.encode_all)
    for text in (word, other, f"{word} is {other}\n{other} {word}", "is it", other):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, offsets = encoder.ids(pieces.Texts(0, np.array([0, len(data)]), data))
        assert ids.tolist() == library.encode_ordinary(text) and offsets.tolist() == [0, len(ids)]


def test_a_full_store_starts_anew(folder, texts, monkeypatch):
    vocabulary = bpe.Vocabulary.load(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    column = pa.array([texts[i] for i in texts])
    whole = [ids.tolist() for _, ids, _ in pieces.encode_column(column, pieces.PieceEncoder(vocabulary.encode_all))]
    monkeypatch.setattr(pieces, "STORED_BYTES", 1000)
    encoder = pieces.PieceEncoder(vocabulary.encode_all)
    for _ in range(3):
        assert [ids.tolist() for _, ids, _ in pieces.encode_column(column, encoder)] == whole
