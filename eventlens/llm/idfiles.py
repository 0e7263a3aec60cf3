"""Token-id files: Huffman-coded blocks in document order.

A file holds blocks of whole documents' ids. Each block can be decoded alone:
a header with counts, the documents' ids and lengths, bit-offset checkpoints,
and the coded ids. Code lengths come from the counts of all ids of the corpus
and are stored at the head of every file, so a file needs nothing beside it.

    file   = magic "TIDS", vocabulary size u32, code lengths u8[size], block*
    block  = documents u32, ids u64, coded bytes u64,
             doc ids i64[documents], lengths i64[documents], offsets i64[...], coded ids
"""

from __future__ import annotations

import functools
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.files import new_file, open_path
from eventlens.llm.huffman import CHECKPOINT, Coder, code_lengths
from eventlens.llm.pieces import PieceEncoder
from eventlens.llm.staging import map_texts, prepare_workers, staged
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

MAGIC = b"TIDS"
BLOCK_IDS = 1 << 20
BLOCK_HEAD = "<IQQ"


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary's tokens.

    Printable Latin-1 characters stand for themselves, the others in order for
    256 and up.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}


@functools.cache
def _encoder(path: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    # The pieces are already split, so the model alone encodes them; special
    # tokens' strings in a text are then ordinary text.
    model, characters = Tokenizer.from_file(path).model, byte_characters()

    def encode(pieces: list[bytes]) -> list[tuple[int, ...]]:
        return [tuple([token.id for token in model.tokenize(piece.decode("latin-1").translate(characters))]) for piece in pieces]

    return PieceEncoder(encode)


def packed_ids(df: DataFrame, tokenizer_path: str, end_id: int, text: str = "text") -> DataFrame:
    """Replace the text by ``ids``: little-endian 16-bit ids, ``end_id`` last.

    For byte-level tokenizers of at most 65,536 ids. Null and empty texts give
    just the end id.
    """

    def start():
        encoder = _encoder(tokenizer_path)

        def compute(texts):
            ids, offsets = encoder.ids(texts)
            ids = np.insert(ids.astype("<u2"), offsets[1:], end_id)
            offsets = (offsets + np.arange(len(offsets))) * 2
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
            return [pa.Array.from_buffers(pa.binary(), len(texts), buffers)]

        return compute

    return map_texts(df, text, [T.StructField("ids", T.BinaryType())], start, keep_text=False)


def id_counts(packed: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in the whole table; one number per vocabulary entry."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = packed.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_id_files(packed: DataFrame, folder: str, size: int = 1 << 16, key: str = "doc_id") -> DataFrame:
    """Write ``ids`` in ascending ``key`` order; return one row per file.

    The rows (``first``, ``path``, ``n_ids``) in ``first`` order are the corpus
    order. Rows with equal keys follow each other.
    """
    lengths = code_lengths(id_counts(packed, size))

    def write(batches):
        coder, out, path, first, total = Coder(lengths), None, None, None, 0
        keys, rows, waiting = [], [], 0

        def flush():
            nonlocal keys, rows, waiting
            ids = np.concatenate([np.frombuffer(x, "<u2") for x in rows])
            coded, offsets = coder.encode(ids)
            out.write(struct.pack(BLOCK_HEAD, len(keys), len(ids), len(coded)))
            for part in (keys, [len(x) // 2 for x in rows], offsets):
                out.write(np.asarray(part, "<i8").tobytes())
            out.write(coded)
            keys, rows, waiting = [], [], 0

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    path, first = new_file(folder, ".ids"), k
                    system, name = open_path(path)
                    system.create_dir(os.path.dirname(name), recursive=True)
                    out = system.open_output_stream(name)
                    out.write(MAGIC + struct.pack("<I", size) + lengths.tobytes())
                keys.append(k)
                rows.append(ids.as_buffer().to_pybytes())
                waiting += len(rows[-1]) // 2
                total += len(rows[-1]) // 2
                if waiting >= BLOCK_IDS:
                    flush()
        if out is not None:
            if keys:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [first], "path": [path], "n_ids": [total]})

    prepare_workers(packed.sparkSession)
    parts = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.select(F.col(key).cast("long").alias(key), "ids").repartitionByRange(parts, key).sortWithinPartitions(key)
    return staged(ordered.mapInArrow(write, "first long, path string, n_ids long"), "id-files")


def read_blocks(path: str):
    """(document keys, their lengths, all their ids) of each block of a file."""
    system, name = open_path(path)
    with system.open_input_stream(name) as file:
        if file.read(4) != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        size = struct.unpack("<I", file.read(4))[0]
        coder = Coder(np.frombuffer(file.read(size), np.uint8))
        while head := file.read(struct.calcsize(BLOCK_HEAD)):
            documents, count, coded = struct.unpack(BLOCK_HEAD, head)
            keys, lengths, offsets = (np.frombuffer(file.read(8 * n), "<i8") for n in (documents, documents, -(-count // CHECKPOINT)))
            yield keys, lengths, coder.decode(file.read(coded), offsets, count)


def read_id_files(files: DataFrame) -> DataFrame:
    """Per document, read from its file: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit integers. Only the sizes of the files,
    one row each, pass through the driver.
    """
    prepare_workers(files.sparkSession)
    listed = sorted(files.collect(), key=lambda row: (row["first"], row["n_ids"], row["path"]))
    begins = np.cumsum([0] + [row["n_ids"] for row in listed]).tolist()
    spark = files.sparkSession
    work = spark.createDataFrame([(row["path"], begin) for row, begin in zip(listed, begins)], "path string, start long")

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                for keys, lengths, ids in read_blocks(path):
                    end = np.cumsum(lengths)
                    wide = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(wide[4 * a : 4 * b]) for a, b in zip((end - lengths).tolist(), end.tolist())]
                    columns = [pa.array(keys), pa.array(start + end - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start += int(end[-1])

    parts = max(1, len(listed))
    return work.repartition(parts).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_id_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize all documents into id files, read back: place, length and checksum of each."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    packed = staged(packed_ids(docs, path, end_id=2), "packed-ids")
    return read_id_files(write_id_files(packed, new_work_dir(spark, "token-ids")))
