"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from reelkit.llm.neighbours import beam_search, build_graph, embedding_neighbours, nearest_neighbours


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[ids.index(query)]
    return sorted(((-s, i) for i, s in zip(ids, scores) if i != query))[:k]


def test_recall_on_embeddings(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float64)
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i in ids if i % 20 == 0}
    recall = []
    for query, near in found.items():
        assert sorted(near) == list(range(1, 21))
        expected = brute_force(ids, vectors, query, 20)
        recall.append(len({i for _, i in expected} & {i for i, _ in near.values()}) / 20)
        scores = [near[k][1] for k in sorted(near)]
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(scores, [vectors[ids.index(query)] @ vectors[ids.index(near[k][0])] for k in sorted(near)], atol=1e-12)
    assert np.mean(recall) > 0.95


def test_copies_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [3.0, 1.0]), (51, None), (52, [0.0, 0.0]), (53, [nan, 1.0]), (54, [inf, 1.0]), (55, [None, 1.0]), (56, [1.0]), (None, [1.0, 1.0]), (3, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id in (0, 50, 52)"), 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 50, 3.0), *[(0, i + 1, i, 1.0) for i in range(1, 5)], *[(50, i + 1, i, 3.0) for i in range(5)]]
    few = vectors.where("vec_id in (0, 50)")
    assert [tuple(r) for r in nearest_neighbours(few, few, 5).orderBy("query_id").collect()] == [(0, 1, 50, 3.0), (50, 1, 0, 3.0)]
    assert nearest_neighbours(vectors.limit(0), vectors, 5).collect() == []


@pytest.mark.parametrize("length", [100, 1e4, 1e200])
def test_one_very_long_vector_leaves_the_others_found(spark, length):
    vectors = np.random.default_rng(8).normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= length
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    ids = list(range(len(vectors)))
    assert all((7 in found[q]) == (vectors[q] @ vectors[7] > 0) for q in found if abs(vectors[q] @ vectors[7]) > 1)
    assert np.mean([len({i for _, i in brute_force(ids, vectors, q, 20)} & found[q]) / 20 for q in range(0, 2000, 20)]) > 0.95


@pytest.mark.parametrize("n", [1, 2, 30])
def test_small_graphs_reach_every_point(n):
    points = np.random.default_rng(3).normal(size=(n, 4)).astype(np.float32)
    edges, start = build_graph(points)
    place, away = beam_search(points, edges, start, points, n, spread=1)
    assert np.isfinite(away).all() and (np.sort(place, axis=1) == np.arange(n)).all()
