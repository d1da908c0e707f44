"""Neighbours against an exact search over all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(vectors, query, wanted):
    ids = np.array([i for i in vectors if i != query])
    scores = np.array([float((vectors[i] * vectors[query]).sum()) for i in ids])
    return [(int(ids[k]), scores[k]) for k in np.lexsort((ids, -scores))[:wanted]]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    near = [centres[i % 6] + rng.normal(size=24) / 10 for i in range(900)]
    rows = [*near, *rng.normal(size=(500, 24)) * rng.uniform(0.2, 3, (500, 1)), *[near[0]] * 60]
    return {i: np.array(v, dtype=np.float32).astype(float) for i, v in enumerate(rows)}


@pytest.mark.parametrize("forest, block", [(8192, 4096), (300, 20)])
def test_recall(spark, vectors, forest, block, monkeypatch):
    monkeypatch.setattr(neighbours, "FOREST_VECTORS", forest)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in vectors.items()], SCHEMA)
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [i for i in vectors if i % 20 == 0]
    hits = 0
    for query, found in got.items():
        best = exact(vectors, query, 20)
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx((vectors[v] * vectors[query]).sum(), abs=1e-12) for v, s in found)
        hits += len({v for v, _ in found} & {v for v, _ in best})
    assert hits / (20 * len(got)) >= 0.95
    assert [v for v, _ in got[0]] == [v for v, _ in exact(vectors, 0, 20)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [1.0]), (8, [])]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = neighbours.nearest_neighbours(table, F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
