"""Nearest vectors among vectors of very different lengths, and in small tables."""

from __future__ import annotations

import numpy as np

from starloom.llm.neighbours import nearest


def test_one_long_vector_hides_no_neighbours(spark):
    x = np.random.default_rng(3).standard_normal((1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[7] *= 100
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = {(q, int(v)) for q in range(0, 1500, 15) for v in [i for i in np.argsort(-(x @ x[q])) if i != q][:20]}
    found = {(r.query_id, r.vec_id) for r in nearest(vectors, vectors.where("vec_id % 15 = 0")).collect()}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_small_tables_give_all_candidates(spark):
    x = np.random.default_rng(4).standard_normal((15, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert nearest(vectors, vectors, tables=1, reach=0.1).count() == 15 * 14


def test_short_vectors_and_ties(spark):
    """Scores far below 1, each vector three times: the smallest ids of equal vectors win."""
    x = np.repeat(np.random.default_rng(5).standard_normal((200, 16)) * 4e-7, 3, axis=0)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 60 = 0"), reach=1).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 600, 60):
        score = (x[q] * x).sum(1)
        assert found[q] == sorted((i for i in range(600) if i != q), key=lambda i: (-score[i], i))[:20]


def test_unusable_vectors_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("inf"), 1.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted((r.query_id, r.vec_id) for r in nearest(vectors, vectors).collect()) == [(0, 1), (1, 0)]
    assert nearest(vectors.limit(0), vectors.limit(0)).collect() == []
