"""Clusters against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sheetlake.llm.clusters import between, cluster_vectors, search, squared


def plain_clusters(rows: dict[int, list[float]], k: int, rounds: int) -> list[tuple]:
    ids = list(rows)
    x = np.floor(1024 * np.array([rows[i] for i in ids], np.float64)).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda j: hashlib.sha256(f"3:{ids[j]}".encode()).hexdigest())[:k]
    c = x[first]
    for turn in range(rounds + 1):
        d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        if turn < rounds:
            c = np.array([x[near == j].sum(axis=0) // (near == j).sum() if (near == j).any() else c[j] for j in range(len(c))])
    own = d[np.arange(len(x)), near]
    return sorted((i, int(j), int(e), int(own[near == j].sum()), int(own.sum()), hashlib.sha256(",".join(map(str, c[j].tolist())).encode()).hexdigest())
                  for i, j, e in zip(ids, near, own))


@pytest.mark.parametrize("k, dimensions", [(8, 64), (1, 64), (25, 3)])
def test_clusters_equal_plain_ones(spark, k, dimensions):
    """Coarse values make ties and equal vectors frequent."""
    rng = np.random.default_rng(k)
    x = np.round(rng.standard_normal((2500, dimensions)) + 2 * rng.standard_normal((12, dimensions))[rng.integers(0, 12, 2500)], 1 if dimensions > 3 else 0)
    x[100:400] = x[100]
    rows = {i * 3: v.tolist() for i, v in enumerate(x)}
    df = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], "vec_id long, embedding array<double>, cluster int").repartition(5)
    assert sorted(tuple(r) for r in cluster_vectors(df, k=k, dimensions=dimensions).collect()) == plain_clusters(rows, k, 10)


def test_search_finds_the_two_nearest():
    rng = np.random.default_rng(2)
    x, centroids = rng.integers(-5, 6, (4000, 4)), rng.integers(-5, 6, (60, 4))
    near, second, d_near, d_second = search(x, centroids, between(centroids), rng.integers(0, 30, 4000), rng.integers(30, 60, 4000))
    d = np.array([squared(x, c) for c in centroids]).T
    assert (near == d.argmin(axis=1)).all() and (d_near == d.min(axis=1)).all()
    assert (d_second == np.sort(d, axis=1)[:, 1]).all() and (near != second).all()


def test_odd_vectors_and_empty_tables(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1e300, 1.0]), (None, [0.5, 1.0]), (8, [9.0, 9.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(df, k=8, rounds=2, dimensions=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "8", "None"]
    assert len({r.cluster for r in got if r.vec_id == 1}) == 1 and all(r.inertia == sum(s.distance for s in got) for r in got)
    assert cluster_vectors(df.where("vec_id = 2")).count() == 0
    assert cluster_vectors(df.limit(0)).count() == 0
