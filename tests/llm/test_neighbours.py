"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from possum.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def brute_force(rows, query_id, k):
    own = np.array(dict(rows)[query_id], dtype=np.float32).astype(float)
    near = [(float(np.sqrt(((np.array(v, dtype=np.float32).astype(float) - own) ** 2).sum())), i) for i, v in rows if i != query_id]
    return [(i, s) for s, i in sorted(near)[:k]]


def search(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(found[r.query_id]) == r.rank
    return found


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.5 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(1500)]
    found = search(spark, rows, k=5, candidates=400)
    assert len(found) == 150
    hits = 0
    for query_id, near in found.items():
        exact = brute_force(rows, query_id, 5)
        hits += len({i for i, _ in near} & {i for i, _ in exact})
        own = dict(brute_force(rows, query_id, len(rows)))
        assert all(score == own[i] for i, score in near)
    assert hits >= 0.9 * 5 * len(found)


def test_recall_on_vectors_without_clusters(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).standard_normal((3000, 32)).astype(np.float32))]
    found = search(spark, rows, k=5, candidates=400)
    hits = sum(len({i for i, _ in near} & {i for i, _ in brute_force(rows, query_id, 5)}) for query_id, near in found.items())
    assert hits >= 0.9 * 5 * 300


def test_odd_vectors(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(30)] + [(30, [1.0, 2.5]), (31, [9.0, 9.0])]
    odd = [(40, None), (50, [0.0, 0.0]), (60, [float("nan"), 1.0]), (70, [None, 1.0]), (80, [1.0]), (None, same), (0, same),
           (90, [float("inf"), 1.0]), (100, [])]
    found = search(spark, rows + odd, k=4)
    assert found == {q: brute_force(rows, q, 4) for q in (0, 10, 20, 30)}


def test_few_or_no_rows(spark):
    assert search(spark, []) == {}
    assert search(spark, [(10, [1.0, 0.0])]) == {}
    assert search(spark, [(10, [1.0, 0.0]), (11, [1.0, 1.0])]) == {10: [(11, 1.0)]}
