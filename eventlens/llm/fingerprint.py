"""Locality-sensitive text digests from byte triplets.

A digest says for each of ``BUCKETS`` buckets in which quartile its count of
hashed byte triplets lies, and how long the text is. Small edits move few
buckets to another quartile, so the difference of two digests tells how alike
the texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bytetext import text_slices
from eventlens.llm.staging import prepare_workers
from eventlens.sources.tables import read_table

BUCKETS = 1024
# Quartile steps per bucket from which two texts count as wholly unlike.
UNLIKE = 1.5


def digests(column: pa.Array) -> np.ndarray:
    """A row of bytes per text: the logarithm of its length, then two bits per bucket."""
    return np.concatenate([np.zeros((0, 1 + BUCKETS // 4), np.uint8), *map(_slice_digests, text_slices(column))])


def _slice_digests(texts) -> np.ndarray:
    rows, data, size = len(texts), texts.data.astype(np.uint32), np.diff(texts.offsets)
    row = np.repeat(np.arange(rows) * BUCKETS, size)
    hashed = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(0x9E3779B1)
    hashed ^= hashed >> 15
    hashed *= np.uint32(0x85EBCA77)
    whole = row[:-2] == row[2:]
    counts = np.bincount((row[:-2] + (hashed >> 16) % BUCKETS)[whole], minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS)
    ordered = np.sort(counts, axis=1)
    codes = np.zeros((rows, BUCKETS), np.uint8)
    for quarter in (1, 2, 3):
        codes += counts > ordered[:, [quarter * BUCKETS // 4 - 1]]
    codes = codes.reshape(rows, -1, 4)
    packed = codes[:, :, 0] | codes[:, :, 1] << 2 | codes[:, :, 2] << 4 | codes[:, :, 3] << 6
    length = np.minimum(255, np.round(8 * np.log2(size + 1))).astype(np.uint8)
    return np.concatenate([length[:, None], packed], axis=1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """0 to 1 for each pair of digests; 1 for equal ones."""
    shifts = np.array([0, 2, 4, 6], np.uint8)
    a, b = ((x[:, 1:, None] >> shifts & 3).astype(np.int16) for x in (left, right))
    difference = np.abs(a - b).sum(axis=(1, 2)) / BUCKETS
    difference = difference + np.abs(left[:, 0].astype(np.int16) - right[:, 0]) / 255
    return 1 - np.minimum(1, difference / UNLIKE)


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal the table out in stretches of ascending ``key``, each followed by its successor.

    Adds ``stretch`` and ``borrowed``: a stretch ends with a borrowed copy of
    the row that comes after it, the first row of all after the last one.
    """
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stretches are cut at rounded keys; within them and where they meet, the keys themselves decide.
    docs = docs.withColumn("_order", F.coalesce(F.col(key), F.lit(-(1 << 63)))).withColumn("_rounded", F.col("_order").cast("double"))
    cuts = docs.approxQuantile("_rounded", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="_rounded", outputCol="stretch").transform(docs)
    firsts = docs.groupBy("stretch").agg(F.min("_order").alias("_order")).orderBy("stretch").collect()
    places = [(row["_order"], firsts[i - 1]["stretch"]) for i, row in enumerate(firsts)]
    before = F.broadcast(spark.createDataFrame(places, "_order long, stretch double"))
    borrowed = docs.drop("stretch").join(before, "_order").select(*docs.columns, F.lit(True).alias("borrowed"))
    every = docs.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return every.repartition(parts // 4, "stretch").sortWithinPartitions("stretch", "borrowed", "_order", text).drop("_order", "_rounded")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare the digest of each text with those of an edited text and of the next document.

    The edit replaces the last quarter of the code points by the beginning of
    the next document. A null text reads as empty. Rows with equal ids follow
    each other in the order of their texts.
    """
    prepare_workers(docs.sparkSession)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(ids, texts):
        """Rows for all but the last text, which only follows."""
        edited = []
        for text, after in zip(texts, texts[1:]):
            cut = len(text) // 4
            edited.append(text[: len(text) - cut] + after[:cut])
        own, changed = digests(pa.array(texts, pa.large_string())), digests(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids[: len(edited)], pa.int64()),
            "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": [row.tobytes().hex() for row in own[:-1]],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": likeness(own[:-1], changed),
            "near_next": likeness(own[:-1], own[1:]),
        })

    def run(batches):
        ids, texts, waiting, closed = [], [], 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, stretch, borrowed = (column[i].as_py() for column in batch.columns)
                if stretch == closed:
                    continue  # a second borrowed row: its id is repeated
                ids.append(doc_id)
                texts.append(text or "")
                waiting += len(texts[-1])
                if borrowed or waiting > 1 << 20 and len(texts) > 1:
                    yield compare(ids, texts)
                    keep = 0 if borrowed else 1
                    ids, texts = ids[len(ids) - keep :], texts[len(texts) - keep :]
                    waiting, closed = sum(map(len, texts)), stretch if borrowed else closed

    return with_next_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", "text").mapInArrow(run, schema)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest every document and measure how alike an edited copy and the next document are."""
    return edited_likeness(read_table(spark, tables_dir, "documents"))
