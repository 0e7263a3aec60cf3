"""Manifests and proofs against a tree hashed by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(nodes):
    """The last node of a tree, and for every leaf the nodes beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            beside[leaf] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[leaf] = place // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def by_hand(rows):
    """doc_id -> leaf, subroot, root and proof, from the rule itself."""
    trees = {}
    for doc_id, source, lang, n_chars, text, _ in rows:
        fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)]
        trees.setdefault((lang is not None, (lang or "").encode()), []).append((doc_id, digest("".join(fields))))
    grown = [(sorted(leaves), *grow([leaf for _, leaf in sorted(leaves)])) for _, leaves in sorted(trees.items())]
    root, above = grow([subroot for _, subroot, _ in grown])
    return {
        doc_id: (leaf, subroot, root, "".join(own + upper))
        for (leaves, subroot, beside), upper in zip(grown, above)
        for (doc_id, leaf), own in zip(leaves, beside)
    }


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; one language has one row, another has none but null."""
    langs = ["de"] * 37 + ["en"] * 64 + [None] * 5 + ["é"] + ["", ""]
    return [(7 * i - 90, None if i % 9 == 0 else "web", lang, None if i % 11 == 0 else i, None if i % 13 == 0 else "ü" * (i % 5), "x")
            for i, lang in enumerate(langs)]


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_equal_the_tree_by_hand(spark, rows, height):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    written = manifest.write_manifest(docs, height=height)
    changed = F.col("doc_id") % 4 == 0
    now = docs.withColumn("n_chars", F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = {row["doc_id"]: row for row in manifest.prove_documents(written, now, height=height).collect()}
    expected = by_hand(rows)
    assert {i: (row["leaf"], row["subroot"], row["root"], row["proof"].hex()) for i, row in found.items()} == expected
    intact = {i for i, _, _, n_chars, *_ in rows if i % 4 or n_chars is None}
    assert {i for i, row in found.items() if row["verified"]} == intact
    assert all((row["folded_root"] == row["root"]) == row["verified"] for row in found.values())


def test_some_rows_are_proven_alone(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    written = manifest.write_manifest(docs, height=3)
    some = docs.filter("doc_id % 5 = 0")
    strange = spark.createDataFrame([(10**12, "web", "en", 1, "new", "x"), (rows[0][0], "web", "fi", 1, "", "x")], SCHEMA)
    found = manifest.prove_documents(written, some.union(strange), height=3).collect()
    assert sum(row["verified"] for row in found) == some.count() and len(found) == some.count() + 2
    assert all(row["root"] is None for row in found if not row["verified"])


def test_repeated_rows_null_ids_and_no_rows(spark, rows):
    docs = spark.createDataFrame([*rows[:9], *rows[:9], (None, None, None, None, None, None)] * 2, SCHEMA)
    found = manifest.prove_documents(manifest.write_manifest(docs), docs).collect()
    assert len(found) == 38 and all(row["verified"] for row in found)
    none = docs.limit(0)
    assert manifest.prove_documents(manifest.write_manifest(none), docs).filter("verified").count() == 0
    assert manifest.prove_documents(manifest.write_manifest(docs), none).count() == 0
