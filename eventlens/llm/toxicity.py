"""Toxicity scores from a sparse logistic regression.

Features are hashed words, word pairs and pairs with one word skipped, each
counted once per text. Beginnings of longer words stand for their inflected
forms, of which any single one is rare. The model is trained online with FTRL-proximal: every
weight has a learning rate of its own, and an L1 penalty keeps most of them at
zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.bytetext import PUNCTUATION, Texts, lower_hash, mix, text_slices, word_spans
from eventlens.llm.staging import hashed_sample, map_texts, prepare_workers
from eventlens.sources.tables import read_table

FEATURE_BITS = 20
# Bytes of the word beginnings.
BEGINNINGS = (5, 6, 7, 8)
TRAINING_ROWS = 12_000
THRESHOLD = 0.3


@dataclass
class Model:
    """Weights by feature, and the bias."""

    weights: np.ndarray
    bias: float


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(feature, row) of every word, word pair, skip pair and word beginning of a slice."""
    start, end, rows = word_spans(texts, PUNCTUATION)
    ranges = lower_hash(texts)
    hashes = mix(ranges.of(start, end))
    found, owners = [hashes], [rows]
    for size in BEGINNINGS:
        longer = end - start > size
        found.append(mix(ranges.of(start[longer], start[longer] + size) + np.uint64(size)))
        owners.append(rows[longer])
    for gap in (1, 2):
        if len(hashes) > gap:
            pair = mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])
            same = rows[:-gap] == rows[gap:]
            found.append(pair[same])
            owners.append(rows[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(
    examples: list[tuple[np.ndarray, int]],
    passes: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.1,
) -> Model:
    """FTRL-proximal over (distinct features, label) examples; the bias has no penalty."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    shuffled = np.random.default_rng(7)

    def weights(at):
        shrunk = np.where(at == size, z[at], np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0))
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for i in shuffled.permutation(len(examples)):
            found, label = examples[i]
            at = np.append(found, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    every = weights(np.arange(size + 1))
    return Model(every[:-1], float(every[-1]))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on (``doc_id``, ``text``, ``toxic``), at most ``rows`` of them chosen by hash.

    Rows without a label are left out. Without any rows all scores are 0.5.
    """
    prepare_workers(labelled.sparkSession)

    def fit(batches):
        examples = []
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for texts in text_slices(batch.column(0)):
                found, owners = features(texts)
                order = np.argsort(owners, kind="stable")
                cuts = np.searchsorted(owners[order], np.arange(1, len(texts)))
                for i, part in enumerate(np.split(found[order], cuts)):
                    examples.append((np.unique(part).astype(np.int32), int(labels[texts.first_row + i])))
        model = fit_ftrl(examples)
        used = np.flatnonzero(model.weights)
        rows = [pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.bias))]
        yield pa.RecordBatch.from_arrays(rows, ["feature", "weight"])

    rows_in = labelled.filter("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    # The weights depend on the order of the rows, so that is fixed by their content.
    ordered = rows_in.repartition(1).sortWithinPartitions(F.xxhash64("text", "toxic"))
    found = ordered.mapInArrow(fit, "feature long, weight double").toPandas()
    model = Model(np.zeros(1 << FEATURE_BITS), 0.0)
    for feature, weight in zip(found["feature"], found["weight"]):
        if feature < 0:
            model.bias = float(weight)
        else:
            model.weights[feature] = weight
    return model


def score(df: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, 0 to 1, from the whole text; null and empty texts get that of the bias."""
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def start():
        weights = np.zeros(1 << FEATURE_BITS)
        weights[used] = values

        def compute(texts):
            found, owners = features(texts)
            heavy = weights[found] != 0
            once = np.unique((owners[heavy] << FEATURE_BITS) | found[heavy])
            total = bias + np.bincount(once >> FEATURE_BITS, weights[once & ((1 << FEATURE_BITS) - 1)], len(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

        return compute

    return map_texts(df, text, [T.StructField("score", T.DoubleType())], start, keep_text)


def held_out(doc_id: F.Column | str) -> F.Column:
    """Whether a document is kept from training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that aren't held out.

    Of repeated labels the highest counts. The sample is drawn from the
    labels, so only its texts are read.
    """
    usable = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(~held_out("doc_id") & F.col("toxic").isNotNull())
    if usable.isEmpty():
        return Model(np.zeros(1 << FEATURE_BITS), 0.0)
    chosen = F.broadcast(hashed_sample(usable, "doc_id", TRAINING_ROWS))
    return train(docs.select("doc_id", "text").join(chosen, "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = score(docs, model, keep_text=False)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under ``THRESHOLD``, with their columns as they are."""
    columns = docs.columns
    kept = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    return score(kept, train_on_labels(docs, labels), keep_text=False).filter(F.col("score") < THRESHOLD).select("row.*")
