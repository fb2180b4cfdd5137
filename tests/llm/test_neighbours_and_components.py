"""Nearest neighbours and connected components against plain computations."""

from __future__ import annotations

import random

import numpy as np

from moodscope.operators.components import connected_components
from moodscope.llm.multi_index import nearest_cells, nearest_neighbours

VECTORS = "vec_id bigint, embedding array<float>, rank int"


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(1500, 16)), np.tile(rng.normal(size=16), (500, 1))]).astype(np.float32)
    odd = [(5001, None, 1), (5002, [0.0] * 16, 1), (5003, [float("nan")] * 16, 1), (5004, [None] * 16, 1), (5005, [1.0], 1), (None, [1.0] * 16, 1)]
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)] + odd, VECTORS)
    found: dict[int, list] = {}
    for r in nearest_neighbours(rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 2000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -9
        want = np.argsort(-score, kind="stable")[:5].tolist()
        hits += len(set(want) & set(found[query]))
        if query >= 1500:  # equal vectors: the smallest ids come first
            assert found[query] == want
    assert len(found) == 40 and hits >= 0.9 * 200


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [0.0, 1.0], 1)], VECTORS)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(rows).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(rows.limit(0)).count() == 0


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    first, second = rng.random(6), rng.random(7)
    cells = nearest_cells(first, second, np.ones(42, np.int64), 42)
    sums = (first[:, None] + second).ravel()
    assert sorted(cells) == list(range(42)) and (np.diff(sums[cells]) >= 0).all()


def test_components_of_random_graphs(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)] + [(7, 7), (None, 3)]
    root = {v: v for e in edges[:-1] for v in e}
    for _ in root:
        for a, b in edges[:-1]:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {v: r for v, r in root.items() if v in got} and all(root[v] == v for v in root if v not in got)
