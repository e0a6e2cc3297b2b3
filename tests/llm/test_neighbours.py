"""Neighbours found against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chainsmith.llm.neighbours import CentroidGraph, balanced_centroids, nearest_neighbours


def brute_force(vectors: dict[int, list[float]], query: int, count: int) -> list[tuple[int, float]]:
    q = np.array(vectors[query])
    scores = [(-float(np.dot(q, v)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:count]]


def test_odd_vectors_ties_and_copies(spark):
    rng = np.random.default_rng(2)
    good = {i: [float(x) for x in rng.integers(-3, 4, 6)] for i in range(200)}
    good = {i: v if any(v) else [1.0] * 6 for i, v in good.items()}
    good |= {i: [9.0, 0.0, 0.0, 1.0, 0.0, 0.0] for i in range(200, 260)}  # copies, nearest to many
    odd = {300: None, 301: [0.0] * 6, 302: [1.0, None, 0.0, 0.0, 0.0, 0.0], 303: [float("nan")] * 6, 304: [float("inf")] + [0.0] * 5, 305: []}
    rows = [(i, v, "x") for i, v in (good | odd).items()]
    rows += [rows[10], rows[10], rows[17], rows[200]]  # repeated rows count once
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 10 == 0, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in good if i % 10 == 0}
    for query, found in got.items():
        assert found == [(k + 1, i, s) for k, (i, s) in enumerate(brute_force(good, query, 20))]


def test_few_candidates_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    few = nearest_neighbours(spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [0.5])], schema), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id, r.score) for r in few.collect()] == [(1, 1, 5.0), (2, 2, 0.5)]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_evenly_spread_vectors_on_many_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(60_000, 24))
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    got: dict[int, set] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 2000 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(got) == 30
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(found & set(np.argsort(-scores)[:20].tolist())) >= 19


def test_an_id_with_several_vectors_is_returned_once(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [3.0, 0.0]), (2, [1.0, 5.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 3.0), (2, 2, 1.0)]


def test_recall_of_the_graph():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(4000, 16)) + 4 * rng.normal(size=(20, 16))[rng.integers(0, 20, 4000)]
    centroids = balanced_centroids(points, 10, rng)
    queries = points[:300]
    found, _ = CentroidGraph.build(centroids).search(queries, 64)
    nearest = ((queries[:, None, :] - centroids[None]) ** 2).sum(2).argsort(1)[:, :10]
    assert np.mean([len(set(a) & set(b[:64])) / 10 for a, b in zip(nearest, found)]) > 0.9
