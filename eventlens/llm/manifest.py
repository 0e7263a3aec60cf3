"""A Merkle manifest of a document table, and proofs against it.

Every row becomes a leaf: the hash of its fields. Per language the leaves, in
order of their ids, are hashed together in pairs, level by level, up to one
subroot, and the subroots likewise up to one root. Whoever knows the root can
tell from a row and the nodes beside its path whether the row is as it was.

Nodes are hashed in blocks of 4,096 neighbours, so a task never sees more of a
tree. Proofs are made a block at a time too: a task works out which nodes all
its leaves together lack, fetches each of these once, derives the inner nodes
that the leaves share, and writes out every single proof from them.

All hashes are SHA-256 in lowercase hex; a node's input is the text of the
hashes below it. A node without a neighbour is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import prepare_workers, staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEIGHT = 12
# The name of the tree over all subroots; those of languages are never empty.
ALL = ""


@dataclass(frozen=True)
class Manifest:
    """``leaves``: every row's leaf with its place; ``nodes``: all nodes; ``trees``: size and place of each language."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _field(name: str) -> Column:
    """A value as text behind its length in bytes, so that no two rows give the same input; ``-`` for null."""
    text = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digests(docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", tree: str = "lang") -> DataFrame:
    """(``tree``, ``key``, ``nth``, ``digest``) of every row; ``nth`` numbers rows of one tree with the same key."""
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))  # null comes first
    leaves = docs.select(name.alias("tree"), F.col(key).alias("key"), F.sha2(F.concat(*map(_field, fields)), 256).alias("digest"))
    same_key = Window.partitionBy("tree", "key").orderBy("digest")
    return leaves.withColumn("nth", F.row_number().over(same_key))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in the order of their tree, and the tree's ``size``.

    The table is cut into stretches of neighbouring keys. Places are counted
    within each stretch, and on from those of the stretches before it.
    """
    order = ["key", "digest"]
    cut = staged(leaves.repartitionByRange("tree", *order).withColumn("stretch", F.spark_partition_id()), "manifest-stretches")
    by_tree = Window.partitionBy("tree")
    sizes = cut.groupBy("tree", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "stretch", F.sum("n").over(by_tree).alias("size"),
        F.coalesce(F.sum("n").over(by_tree.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "stretch").orderBy(*order)) - 1
    return cut.withColumn("place", place).join(sizes, ["tree", "stretch"]).withColumn(
        "place", F.col("before") + F.col("place")).drop("stretch", "before")


def _climb(table: pa.Table, height: int) -> pa.Table:
    """All nodes above a block of neighbours, up to ``height`` levels or the tree's last node."""
    rows = table.sort_by("place")
    tree, level, size, place = (rows[name][0].as_py() for name in ("tree", "level", "size", "place"))
    digests, found = rows["digest"].to_pylist(), []
    for _ in range(height):
        if size == 1:
            break
        digests = [_hash("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        level, size, place = level + 1, (size + 1) // 2, place // 2
        found += [(tree, level, size, place + i, digest) for i, digest in enumerate(digests)]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 5, NODE_TYPES)], NODE_NAMES)


NODE_NAMES = ["tree", "level", "size", "place", "digest"]
NODE_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
NODES = "tree string, level int, size long, place long, digest string"


def _grown(placed: DataFrame, height: int) -> DataFrame:
    """All nodes of the trees over the placed leaves, these included; ``size`` counts the nodes of a level."""

    def climb(table: pa.Table) -> pa.Table:
        return _climb(table, height)

    nodes = top = placed.select("tree", F.lit(0).alias("level"), "size", "place", "digest")
    level = 0
    while not top.filter("size > 1").isEmpty():
        blocks = top.filter("size > 1").groupBy("tree", F.shiftright("place", height))
        above = staged(blocks.applyInArrow(climb, NODES), "manifest-nodes")
        level += height
        nodes, top = nodes.union(above), above.filter(F.col("level") == level)
    return nodes


def write_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", tree: str = "lang",
                   height: int = HEIGHT) -> Manifest:
    """Hash a table into a manifest, stored in the shared working folder.

    Each value of ``tree`` (null too) has its own tree, over its rows in order
    of ``key`` (nulls first, equal keys by digest). Other columns than
    ``fields`` don't count. An empty table has no root. A task hashes blocks of
    2 ** ``height`` neighbours.
    """
    prepare_workers(docs.sparkSession)
    leaves = staged(_placed(staged(leaf_digests(docs, fields, key, tree), "manifest-leaves")), "manifest-leaves")
    nodes = _grown(leaves, height)
    subroots = nodes.filter("size = 1").select(F.lit(ALL).alias("tree"), F.col("tree").alias("key"), "digest")
    trees = staged(_placed(subroots), "manifest-trees")
    sizes = leaves.groupBy("tree").agg(F.first("size").alias("size"))
    trees_by_name = sizes.join(trees.select(F.col("key").alias("tree"), F.col("place").alias("tree_place"), F.col("size").alias("trees")), "tree")
    return Manifest(leaves, nodes.union(_grown(trees, height)), trees_by_name)


def _levels(size: int) -> Iterator[int]:
    """The number of nodes of each level below the last, from the leaves up."""
    while size > 1:
        yield size
        size = (size + 1) // 2


def _missing(table: pa.Table) -> pa.Table:
    """The fewest nodes that, with a block's leaves, give all their paths to the root."""
    tree, block, size, tree_place, trees = (table[name][0].as_py() for name in ("tree", "block", "size", "tree_place", "trees"))
    found = []
    for name, known, count in ((tree, set(table["place"].to_pylist()), size), (ALL, {tree_place}, trees)):
        for level, nodes in enumerate(_levels(count)):
            found += [(tree, block, name, level, i ^ 1) for i in known if i ^ 1 < nodes and i ^ 1 not in known]
            known = {i // 2 for i in known}
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
    names = ["tree", "block", "of", "level", "place"]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 5, kinds)], names)


def fold(leaf: str, turns: list[tuple[int, str | None]]) -> str:
    """The root that a leaf gives with the nodes beside its path; each comes with the place it stands beside."""
    for place, beside in turns:
        leaf = _hash(leaf if beside is None else beside + leaf if place % 2 else leaf + beside)
    return leaf


def _proofs(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every row's proof, and the root that its present digest gives with it."""
    tree, size, tree_place, trees = (rows[name][0].as_py() for name in ("tree", "size", "tree_place", "trees"))
    nodes = {(of, level, place): digest for of, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("of", "level", "place", "digest")))}
    places, leaves = rows["place"].to_pylist(), rows["leaf"].to_pylist()
    nodes |= {(tree, 0, place): leaf for place, leaf in zip(places, leaves)}

    def rise(name: str, known: set[int], count: int) -> str:
        level = 0
        for level, _ in enumerate(_levels(count), 1):
            known = {i // 2 for i in known}
            for i in known:
                nodes[name, level, i] = _hash(nodes[name, level - 1, 2 * i] + nodes.get((name, level - 1, 2 * i + 1), ""))
        return nodes[name, level, 0]

    subroot = rise(tree, set(places), size)
    nodes[ALL, 0, tree_place] = subroot
    root = rise(ALL, {tree_place}, trees)
    proofs, folded = [], []
    paths = [(tree, 0, size), (ALL, tree_place, trees)]
    for place, digest in zip(places, rows["digest"].to_pylist()):
        turns = [
            (start >> level, nodes.get((name, level, start >> level ^ 1)))
            for name, start, count in [(tree, place, size), *paths[1:]]
            for level, _ in enumerate(_levels(count))
        ]
        proofs.append(bytes.fromhex("".join(beside for _, beside in turns if beside)))
        folded.append(fold(digest, turns))
    n = len(places)
    columns = [rows["key"], rows["leaf"], pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs, pa.binary()), pa.array(folded, pa.string())]
    return pa.table(columns, ["key", "leaf", "subroot", "root", "proof", "folded_root"])


def prove_documents(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", tree: str = "lang",
                    height: int = HEIGHT) -> DataFrame:
    """Check rows, all or some of a table, against the manifest written from it.

    Returns the key, ``leaf``, ``subroot`` and ``root`` as the manifest has
    them, ``proof`` (the hashes beside the leaf's path up to the root, 32 bytes
    each), ``folded_root`` (what the row as it is now gives with the proof) and
    ``verified``. A row whose key and tree the manifest lacks has nulls and
    isn't verified. Of rows with one key, the nth by digest is held against the
    nth of the manifest.
    """
    prepare_workers(docs.sparkSession)
    stored = manifest.leaves.select("tree", F.col("key").alias("known"), "nth", F.col("digest").alias("leaf"), "place")
    now = leaf_digests(docs, fields, key, tree)
    same = (now.tree == stored.tree) & now.key.eqNullSafe(stored.known) & (now.nth == stored.nth)
    rows = now.join(stored, same, "left").select(now.tree, "key", "digest", "leaf", "place", F.shiftright("place", height).alias("block"))
    rows = staged(rows, "manifest-rows")
    # Every block gets its tree's facts by its own key, so a large tree is spread over many tasks.
    blocks = manifest.trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("size") - 1, height))))
    found = rows.filter("place is not null").join(blocks, ["tree", "block"])
    missing = found.groupBy("tree", "block").applyInArrow(_missing, "tree string, block long, of string, level int, place long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = missing.join(nodes, ["of", "level", "place"])
    key_type = rows.schema["key"].dataType.simpleString()
    proofs = found.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _proofs, f"key {key_type}, leaf string, subroot string, root string, proof binary, folded_root string")
    unknown = rows.filter("place is null").select("key", *[F.lit(None).cast(kind) for kind in ("string", "string", "string", "binary", "string")])
    return proofs.union(unknown).select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
