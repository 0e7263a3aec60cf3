"""Documents linked by the Jaccard similarity of their word shingles.

Two sets that share at least a given part also share shingles among the rarest
of each. Every document therefore offers a prefix of its rarest shingles, and
only documents that meet there are compared. A document whose prefix holds
frequent shingles would meet many others: it takes a longer prefix, and a
partner then has to share as many more of its shingles.

Documents with equal sets form one class and are compared once. Groups of near
copies are first linked to leaders, in turns, so that later only documents that
are still apart need comparing. Where many of these still share a shingle, as
edited copies of one text do, they are compared by what sets each apart from the
others.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.bytetext import shingle_sets, text_slices
from eventlens.llm.components import connected_components
from eventlens.llm.staging import map_texts, prepare_workers, staged
from eventlens.sources.tables import read_table

# Shingles are counted together by this many bits of their hash.
BUCKET_BITS = 22
BLOCKS = 64
LONGEST_MATCH = 4
# What comparing two whole documents costs, in looked-up prefix entries.
COMPARING = 20
BROADCAST_IDS = 1_000_000
PARTNER = ("doc_id", "n", "match", "place", "component")
PARITY_BITS = 2048
# Documents at a shingle beyond which they are compared by their differences.
CROWD = 50


def set_classes(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, number of shingles and a digest of the set for every row."""

    def start():
        def compute(texts):
            sets = shingle_sets(texts, size)
            digests = [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets]
            return [pa.array([len(found) for found in sets], pa.int64()), pa.array(digests, pa.binary())]

        return compute

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType())]
    return map_texts(docs.select("doc_id", "text"), "text", fields, start, keep_text=False)


def bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many documents the shingles of each bucket stand, over all documents.

    The table has 4 million numbers whatever the size of the corpus. Shingles
    share buckets, but of a document's many shingles some share theirs with
    few others, and the rarest are what counts. The numbers only put shingles in
    an order that is the same for all documents; no link depends on them.
    """
    prepare_workers(docs.sparkSession)
    buckets = 1 << BUCKET_BITS

    def tally(batches):
        table, held, waiting = np.zeros(buckets, np.uint32), [], 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                held += shingle_sets(texts, size)
                waiting += sum(map(len, held[-len(texts) :]))
                if waiting > 2_000_000:
                    table += _in_buckets(np.concatenate(held))
                    held, waiting = [], 0
        if waiting:
            table += _in_buckets(np.concatenate(held))
        if table.any():
            parts = [part.tobytes() for part in np.split(np.minimum(table, 65_535).astype(np.uint16), BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(buckets // BLOCKS, np.uint32)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint16)
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(tally, schema).groupBy("block").applyInArrow(add, schema).toPandas()
    table = np.zeros((BLOCKS, buckets // BLOCKS), np.uint32)
    for block, counts in zip(rows["block"], rows["counts"]):
        table[block] = np.frombuffer(counts, np.uint32)
    return table.ravel()


def _in_buckets(found: np.ndarray) -> np.ndarray:
    return np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=1 << BUCKET_BITS).astype(np.uint32)


def prefix_of(found: np.ndarray, percent: int, counts: np.ndarray, usual: int) -> tuple[int, np.ndarray]:
    """(shingles a partner must share, prefix in which it must share them)."""
    often = counts[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.int64)
    order = np.lexsort((found, often))
    base = len(found) - -(-percent * len(found) // 100)
    alike = len(found) - -(-2 * percent * len(found) // (100 + percent))  # what may differ from a set of the same size
    met = np.cumsum(np.maximum(often[order][: alike + LONGEST_MATCH] - usual, 0) + 1)
    choices = range(1, min(LONGEST_MATCH, len(found) - base) + 1)
    # Documents met, fewer the more shingles must agree, cost a comparison each.
    match = min(choices, key=lambda k: met[alike + k - 1] * (1 + COMPARING / k**2))
    return match, found[order[: base + match]]


def parity(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS`` bits.

    Two sets differ in at least as many shingles as their parities do in bits.
    """
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefixes(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n``, ``match``, ``prefix`` and ``parity`` of every row with shingles."""
    usual = int(np.median(counts))  # what other shingles add to a bucket

    def start():
        def compute(texts):
            sets = shingle_sets(texts, size)
            found = [prefix_of(one, percent, counts, usual) if len(one) else (0, one) for one in sets]
            offsets = np.cumsum([0] + [len(prefix) for _, prefix in found]).astype(np.int32)
            values = np.concatenate([prefix for _, prefix in found]).view(np.int64)
            return [
                pa.array([len(one) for one in sets], pa.int64()),
                pa.array([match for match, _ in found], pa.int32()),
                pa.ListArray.from_arrays(offsets, values),
                pa.array([parity(one) for one in sets], pa.list_(pa.int64())),
            ]

        return compute

    fields = [T.StructField("n", T.LongType()), T.StructField("match", T.IntegerType())]
    fields += [T.StructField(name, T.ArrayType(T.LongType())) for name in ("prefix", "parity")]
    return map_texts(docs.select("doc_id", "text"), "text", fields, start, keep_text=False).filter("n > 0")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; few ids go to every task."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; few ids go to every task."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def possible_pairs(pairs: DataFrame, offers: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that can be similar by their parities, with the bits in which these differ."""
    left = offers.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("parity_a"))
    right = offers.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("parity_b"))
    differing = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    both = pairs.join(left, "a").join(right, "b").withColumn("bits", F.aggregate(differing, F.lit(0), lambda total, one: total + one))
    # With d differing shingles the similarity is (n_a + n_b - d) / (n_a + n_b + d).
    return both.filter((100 + percent) * F.col("bits") <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b", "bits")


def whole_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and all shingles, ``found``, of the documents in ``ids``."""

    def start():
        def compute(texts):
            sets = shingle_sets(texts, size)
            offsets = np.cumsum([0] + [len(found) for found in sets]).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

        return compute

    chosen = with_ids(docs.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
    return staged(map_texts(chosen, "text", [T.StructField("found", T.ArrayType(T.LongType()))], start, keep_text=False), "shingle-sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole sets are similar enough."""
    ids = staged(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared-ids")
    sets = whole_sets(docs, ids, size)
    left, right = sets.select(F.col("doc_id").alias("a"), F.col("found").alias("of_a")), sets.select(F.col("doc_id").alias("b"), F.col("found").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _can_link(percent: int) -> Column:
    """Whether two documents that meet at a shingle can link, by their sizes and the shingle's place in both.

    Of two linked sets, neither has more than its size less the least overlap
    outside the other. So the first k shared shingles come no later in its
    order than that number and k.
    """
    overlap = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent))
    last = F.least("match", "match_b") - 1 - overlap
    sizes = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")
    return sizes & (F.col("place") <= F.col("n") + last) & (F.col("place_b") <= F.col("n_b") + last)


def _enough_shared(met: DataFrame) -> DataFrame:
    """Pairs (``doc_id``, ``doc_id_b``) that meet at as many shingles as either asks for."""
    counts = [F.count("*").alias("shared"), F.min(F.least("match", "match_b")).alias("needed")]
    return met.groupBy("doc_id", "doc_id_b").agg(*counts).filter("shared >= needed")


def _leaders(apart: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (``a``, ``b``) of documents and one leader each, from another component.

    Every shingle names one of its documents. At first that is the one with the
    most shingles in common with others, as the original of many edited copies
    has; on later turns a hash decides. A document takes the leader that most of
    its shingles name.
    """
    order = F.xxhash64("doc_id", F.lit(turn))
    rows = apart if turn else apart.join(apart.groupBy("doc_id").agg(F.count("*").alias("common")), "doc_id")
    chosen = [(order if turn else F.struct(-F.col("common"), order)).alias("order"), *(F.col(c).alias(f"{c}_b") for c in PARTNER)]
    first = rows.groupBy("shingle").agg(F.min(F.struct(*chosen)).alias("first")).select("shingle", "first.*").drop("order")
    led = _enough_shared(apart.join(first, "shingle").filter("component != component_b").filter(_can_link(percent)))
    led = led.groupBy("doc_id").agg(F.max(F.struct("shared", "doc_id_b")).alias("most")).select("doc_id", F.col("most.doc_id_b").alias("leader"))
    return led.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _crowds(crowded: DataFrame) -> DataFrame:
    """``crowd``, ``doc_id``, ``n`` and ``component`` of documents that share a crowded shingle.

    Each shingle names its crowd by the document with the most crowded shingles,
    so that those of one text mostly name the same.
    """
    common = crowded.join(crowded.groupBy("doc_id").agg(F.count("*").alias("common")), "doc_id")
    first = F.min(F.struct(-F.col("common"), F.xxhash64("doc_id"), "doc_id"))
    named = common.groupBy("shingle").agg(first.alias("first")).select("shingle", F.col("first.doc_id").alias("crowd"))
    return crowded.join(named, "shingle").select("crowd", "doc_id", "n", "component").distinct()


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of crowds with ``apart``, the shingles in which each differs from what most of its crowd hold."""
    held = members.join(sets, "doc_id")
    counts = held.select("crowd", F.explode("found").alias("shingle")).groupBy("crowd", "shingle").agg(F.count("*").alias("holders"))
    most = counts.join(members.groupBy("crowd").agg(F.count("*").alias("size")), "crowd").filter("2 * holders > size")
    usual = held.join(most.groupBy("crowd").agg(F.collect_list("shingle").alias("usual")), "crowd", "left")
    usual = usual.withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    apart = F.concat(F.array_except("found", "usual"), F.array_except("usual", "found"))
    return usual.select("crowd", "doc_id", "n", "component", apart.alias("apart")).withColumn("differing", F.size("apart"))


def pairs_in_crowds(differing: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) from different components that can link, of members of one crowd.

    Two sets differ from each other in just those shingles in which only one of
    them differs from the usual. If they link, these are few. So either both
    differ little from the usual, and then each links with the member closest to
    it, or they share one of the rarest differences of each.
    """
    # With d differing shingles, two sets link if (100 + percent) * d <= (100 - percent) * (n + n_b).
    beyond = differing.withColumn("beyond", (100 + percent) * F.col("differing") - (100 - percent) * F.col("n"))
    closest = beyond.groupBy("crowd").agg(F.min(F.struct("beyond", "doc_id", "component")).alias("closest"))
    usual = beyond.join(closest, "crowd").filter("beyond + closest.beyond <= 0 and component != closest.component")
    usual = usual.select("doc_id", F.col("closest.doc_id").alias("doc_id_b"))

    rows = differing.select("crowd", "doc_id", "n", "component", "differing", F.explode("apart").alias("shingle"))
    often = rows.groupBy("crowd", "shingle").agg(F.count("*").alias("often"))
    order = Window.partitionBy("crowd", "doc_id").orderBy("often", "shingle")
    rows = rows.join(often, ["crowd", "shingle"]).withColumn("place", F.row_number().over(order) - 1)
    rows = staged(rows.filter(f"often > 1 and {percent} * place <= {100 - percent} * n").drop("often"), "crowd-differences")
    other = rows.select("crowd", "shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "component", "differing", "place")))
    most = (100 - percent) * (F.col("n") + F.col("n_b"))
    more = F.col("differing") - F.col("differing_b")
    early = ((100 + percent) * (2 * F.col("place") - more) <= most) & ((100 + percent) * (2 * F.col("place_b") + more) <= most)
    met = rows.join(other, ["crowd", "shingle"]).filter("doc_id < doc_id_b and component != component_b").filter(early)
    both = met.select("doc_id", "doc_id_b").union(usual)
    return both.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of (``doc_id``, ``text``).

    Two documents link when the shared shingles make up ``percent`` of all
    theirs. Words stand between white space and A-Z count as a-z. Components
    are named by their smallest id. Rows without words or text link with
    nothing. Rows that repeat an id count as copies of one document.
    """
    profiles = staged(set_classes(docs, size), "shingle-profiles")
    classes = staged(profiles.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "shingle-classes")
    every = prefixes(docs, size, percent, bucket_counts(docs, size))
    offers = staged(every.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-prefixes")
    apart = offers.select("doc_id", "n", "match", F.posexplode("prefix").alias("place", "shingle"), F.col("doc_id").alias("component"))

    # Link documents to leaders as long as that goes fast: near copies agree on the leaders of most shingles.
    links, near, before = None, classes.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component")).limit(0), 0
    for turn in count():
        # Only shingles that stand in several components can still link something.
        mixed = apart.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        apart = staged(apart.join(mixed.select("shingle"), "shingle"), "documents-apart")
        if before is None:
            break
        likely = staged(possible_pairs(_leaders(apart, percent, turn), offers, percent), "likely-pairs")
        found = staged(similar_pairs(likely, docs, size, percent), "leader-links")
        new = found.count()
        if not new:
            break
        before = new if 2 * new > before else None
        links = found if links is None else links.union(found)
        near = connected_components(links)
        apart = apart.drop("component").join(near.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        apart = apart.withColumn("component", F.coalesce("component", "doc_id"))

    # Then compare all that share enough shingles and are still apart.
    crowded = apart.groupBy("shingle").agg(F.count("*").alias("documents")).filter(F.col("documents") > CROWD).select("shingle")
    members = staged(_crowds(apart.join(crowded, "shingle")), "crowds")
    apart = apart.join(crowded, "shingle", "left_anti")
    other = apart.select("shingle", *(F.col(c).alias(f"{c}_b") for c in PARTNER))
    met = apart.join(other, "shingle").filter("doc_id < doc_id_b and component != component_b").filter(_can_link(percent))
    met = _enough_shared(met).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))
    if not members.isEmpty():
        sets = whole_sets(docs, staged(members.select("doc_id").distinct(), "crowded-ids"), size)
        met = met.union(pairs_in_crowds(staged(differences(members, sets), "differences"), percent)).distinct()
    rest = staged(possible_pairs(met, offers, percent), "pairs-apart")
    if not rest.isEmpty():
        found = similar_pairs(rest, docs, size, percent)
        near = connected_components(found if links is None else links.union(found))

    named = classes.join(near.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = staged(named.select("digest", F.coalesce("component", "doc_id").alias("component_id")), "named-classes")
    found = profiles.join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the smallest id stays, with one row."""
    groups = staged(link_documents(docs, size, percent), "near-copy-groups")
    copies = staged(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "near-copies")
    kept = without_ids(docs, copies)
    # Only rows of repeated ids are dealt out by id, not all texts.
    again = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    again = staged(again.select("doc_id"), "repeated-ids")
    if not again.isEmpty():
        kept = without_ids(kept, again).unionByName(with_ids(kept, again).dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 90 % of their three-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
