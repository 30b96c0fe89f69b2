"""Recall, order and scores of found neighbours against brute force."""

from __future__ import annotations

import numpy as np

from sheetlake.llm import nearest
from sheetlake.llm.nearest import nearest_neighbours


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 32)) + 2 * rng.standard_normal((12, 32))[rng.integers(0, 12, 3000)]
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[100:160] = x[100]  # one vector many times
    df = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)], "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-12
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        s = np.round(x @ x[q], 12)
        s[q] = -9
        hits += len(set(got[q]) & set(np.lexsort((np.arange(3000), -s))[:20].tolist()))
    assert len(got) == 150 and hits / 3000 >= 0.9
    assert got[100][:20] == list(range(101, 121))


def test_recall_with_unequal_lengths(spark):
    """Most vectors are short and point anywhere; the neighbours are among the few long ones, which point the same way."""
    rng = np.random.default_rng(5)
    x = 0.1 * rng.standard_normal((4000, 16))
    x[::10] = 3 * (np.eye(16)[0] + 0.3 * rng.standard_normal((400, 16)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = list(range(7, 4000, 20))
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, df.where("vec_id % 20 = 7")).collect()}
    products = x[asked] @ x.T
    products[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    assert sum((q, int(i)) in got for q, own in zip(asked, best) for i in own) >= 0.9 * best.size


def test_queries_are_spread_over_groups(spark, monkeypatch):
    """No group meets more than about the set number of queries, and none of the results change."""
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((2000, 8)))], "vec_id long, embedding array<double>")
    found = lambda: {tuple(r) for r in nearest_neighbours(df, df.where("vec_id % 2 = 0")).collect()}
    whole, best = found(), nearest._best

    def bounded(queries, rows, k):
        assert len(queries) <= 200
        return best(queries, rows, k)

    monkeypatch.setattr(nearest, "QUERY_VECTORS", 100)
    monkeypatch.setattr(nearest, "_best", bounded)
    assert {r[:3] for r in found()} == {r[:3] for r in whole}


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]),
            (7, []), (20, [0.0, 2.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5]), (8, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()]
    assert [g[:3] for g in got] == [(0, 1, 1), (0, 2, 20), (20, 1, 1), (20, 2, 0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
