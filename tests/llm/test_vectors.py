"""Links between embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import vectors


@pytest.fixture(scope="module")
def table():
    """Made-up vectors: single ones, chains, a dense group, copies, and ones without a direction."""
    rng = np.random.default_rng(4)
    rows = list(rng.normal(size=(120, 12)))
    rows += [rows[0] + 0.1 * k * rows[1] for k in range(1, 30)]  # a chain that turns from one to another
    rows += [rows[2] + 0.15 * rng.normal(size=12) for _ in range(60)]
    rows += [rows[3]] * 25 + [rows[3] * 7, rows[4] * 1e-30, rows[4] * 1e30]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 0.0], [1.0, 0.1], [1.0] * 12]
    data = [[float(x) for x in row] for row in rows] + odd
    return [(3 * i + 5, vector, i % 3) for i, vector in enumerate(data)]


def all_pairs(table, cosine):
    unit = {}
    for vec_id, vector, _ in table:
        if vector and None not in vector and np.isfinite(vector).all() and np.any(vector):
            row = np.array(vector) / np.abs(vector).max()
            unit[vec_id] = row / np.linalg.norm(row)
    links = {vec_id: set() for vec_id, *_ in table}
    for a, x in unit.items():
        links[a] = {b for b, y in unit.items() if a != b and len(x) == len(y) and x @ y >= cosine}
    component = {}
    for start in sorted(links):
        reach = [start]
        while reach:
            at = reach.pop()
            if at not in component:
                component[at] = start
                reach += links[at]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("block_rows", [10, 64, 8192])
def test_links_equal_all_pairs(spark, table, block_rows):
    rows = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = vectors.link_vectors(rows, block_rows=block_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == all_pairs(table, 0.9)


def test_no_rows_and_rows_without_ids(spark, table):
    rows = spark.createDataFrame(table[:1] * 2 + [(None, [1.0], 0), (None, None, 0)], "vec_id long, embedding array<double>, home int")
    assert vectors.link_vectors(rows.limit(0)).count() == 0
    assert sorted(map(tuple, vectors.link_vectors(rows).collect()), key=str) == [(5, 1, 5, True)] * 2 + [(None, 0, None, True)] * 2
