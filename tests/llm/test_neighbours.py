"""Neighbours found compared with all distances, on vectors built here."""

from __future__ import annotations

import numpy as np

from corpflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, list string, score int"


def brute(rows, query, count):
    best = {}
    for vec_id, vector in rows:
        if vec_id != query[0]:
            gap = float(np.sqrt(((np.array(vector, np.float64) - np.array(query[1], np.float64)) ** 2).sum()))
            best[vec_id] = min(gap, best.get(vec_id, np.inf))
    return [(i, g) for g, i in sorted((g, i) for i, g in best.items())[:count]]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 2
    points = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16))).astype(np.float32).tolist()
    points[200:500] = [points[200]] * 300
    good = list(enumerate(points))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [1.0, 2.0]), (None, points[0]),
           (5004, [None] + [1.0] * 15), (5005, [float("inf")] + [1.0] * 15), (5006, []), (7, points[7])]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in good + odd], SCHEMA).repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    assert sorted(found) == list(range(0, 1500, 50))
    for query, got in found.items():
        want = brute(good, good[query], 10)
        assert [rank for rank, *_ in got] == list(range(1, 11))
        assert [(s, i) for _, i, s in got] == sorted((s, i) for _, i, s in got)
        for _, i, score in got:
            assert abs(score - brute([good[i]], good[query], 1)[0][1]) < 1e-12
        hits += len({i for i, _ in want} & {i for _, i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i, _ in found[250]] == list(range(200, 210))


def test_recall_without_clusters_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 40)
    points = np.random.default_rng(5).normal(size=(12_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(k, v, "", 0) for k, v in enumerate(points.tolist())], SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 120 and all(len(ids) == 10 for ids in found.values())
    hits = sum(len(ids & set(np.argsort(-points @ points[query], kind="stable")[1:11].tolist())) for query, ids in found.items())
    assert hits >= 0.9 * 1200


def test_lonely_queries_read_on(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    points = np.random.default_rng(6).normal(size=(2000, 8))
    points[:5] += 1000
    vectors = spark.createDataFrame([(k, v, "", 0) for k, v in enumerate(points.tolist())], SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 < 5"))
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(k, [float(k), 1.0], "", 0) for k in range(4)], SCHEMA)
    assert [(r.vec_id, r.score) for r in neighbours.nearest_neighbours(few, few.where("vec_id = 1")).orderBy("rank").collect()] == [
        (0, 1.0), (2, 1.0), (3, 2.0)]
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
