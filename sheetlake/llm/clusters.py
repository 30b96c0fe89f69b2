"""Centroid clustering of vectors: exact k-means in whole numbers, with few distances computed.

Every vector remembers its nearest and second-nearest centroid, an upper bound for
its distance to the first and a lower bound for its distance to all others. While
the bounds prove that the nearest centroid is the same, nothing is computed.
Otherwise the search starts from the closer of the two and visits that centroid's
neighbours in order of their distance from it, inside a ball that shrinks with
every better second-nearest one. Bounds are floating-point numbers with a margin;
centroids are compared by exact whole distances, so results depend on neither the
order nor the partitioning of the rows.

Vectors move through the iterations in packed blocks that carry their bounds. The
driver sees only sums per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import discard, materialize

#: Components may be this large after scaling, so that squared distances of 64 of them fit 64 bits.
LARGEST = 1 << 27
MARGIN = 1e-9
#: A block: its vectors, what is known of each, and sums per centroid (components, then the number of vectors).
BLOCK = "ids array<long>, vectors binary, near binary, second binary, upper binary, lower binary, sums binary, inertia array<long>"


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors row by row."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def between(centroids: np.ndarray) -> np.ndarray:
    """Distances between all centroids."""
    return np.sqrt(np.array([squared(centroids, c) for c in centroids], dtype=np.float64))


def search(x: np.ndarray, centroids: np.ndarray, gaps: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector with their squared distances, from a guess of the two.

    Of equally near centroids the one with the smaller number comes first.
    """
    d_near, d_second = squared(x, centroids[near]), squared(x, centroids[second])
    swap = (d_second < d_near) | ((d_second == d_near) & (second < near))
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    d_near, d_second = np.where(swap, d_second, d_near), np.where(swap, d_near, d_second)
    centre, from_centre, guess = near.copy(), np.sqrt(d_near), second.copy()
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    active = np.arange(len(x))
    for step in range(len(centroids)):
        if not len(active):
            break
        other = neighbours[centre[active], step]
        inside = gaps[centre[active], other] <= (from_centre[active] + np.sqrt(d_second[active])) * (1 + MARGIN)
        active, other = active[inside], other[inside]
        new = (other != centre[active]) & (other != guess[active])
        rows, other = active[new], other[new]
        d = squared(x[rows], centroids[other])
        first = (d < d_near[rows]) | ((d == d_near[rows]) & (other < near[rows]))
        between_both = ~first & (d < d_second[rows])
        second[rows[first]], d_second[rows[first]] = near[rows[first]], d_near[rows[first]]
        near[rows[first]], d_near[rows[first]] = other[first], d[first]
        second[rows[between_both]], d_second[rows[between_both]] = other[between_both], d[between_both]
    return near, second, d_near, d_second


def _packing(dimensions: int, scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            vectors = np.floor(scale * batch.column("vector").flatten().to_numpy().reshape(n, dimensions)).astype(np.int32)
            nothing = pa.array([b""], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([vectors.tobytes()], pa.binary()), nothing, nothing,
                 nothing, nothing, nothing, pa.array([[]], pa.list_(pa.int64()))], schema=_schema())
    return pack


def _schema() -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("vectors", "near", "second", "upper", "lower", "sums")],
                      ("inertia", pa.list_(pa.int64()))])


def _assigning(centroids: np.ndarray, before: np.ndarray | None):
    """Assign every vector of a block to its nearest centroid; ``before`` are the centroids that its bounds are from."""
    k, dimensions = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = between(centroids)
        alone = np.min(gaps + np.where(np.eye(k, dtype=bool), np.inf, 0), axis=1) / 2
        moved = np.zeros(k) if before is None else np.sqrt(squared(centroids, before).astype(np.float64))
        others = np.array([np.delete(moved, j).max(initial=0) for j in range(k)])
        for batch in batches:
            for row in batch.to_pylist():
                x = np.frombuffer(row["vectors"], np.int32).reshape(-1, dimensions).astype(np.int64)
                if before is None:
                    near, second = np.zeros(len(x), np.int32), np.full(len(x), min(1, k - 1), np.int32)
                    upper, lower = np.full(len(x), np.inf), np.zeros(len(x))
                else:
                    near, second = (np.frombuffer(row[c], np.int32).copy() for c in ("near", "second"))
                    upper, lower = (np.frombuffer(row[c], np.float64) for c in ("upper", "lower"))
                    upper, lower = (upper + moved[near]) * (1 + MARGIN), (lower - others[near]) * (1 - MARGIN)
                unsure = np.flatnonzero(upper >= np.maximum(lower, alone[near] * (1 - MARGIN))) if k > 1 else np.zeros(0, np.int64)
                near[unsure], second[unsure], d_near, d_second = search(x[unsure], centroids, gaps, near[unsure], second[unsure])
                upper[unsure], lower[unsure] = np.sqrt(d_near), np.sqrt(d_second)
                order = np.argsort(near, kind="stable")
                full, begins = np.unique(near[order], return_index=True)
                sums = np.zeros((k, dimensions + 1), np.int64)
                sums[full, :-1] = np.add.reduceat(x[order], begins, axis=0)
                sums[:, -1] = np.bincount(near, minlength=k)
                yield pa.RecordBatch.from_pylist([row | {"near": near.tobytes(), "second": second.tobytes(), "upper": upper.tobytes(),
                                                         "lower": lower.tobytes(), "sums": sums.tobytes()}], schema=_schema())
    return assign


def _summing(cells: int):
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells, np.int64)
        for batch in batches:
            for packed in batch.column("sums").to_pylist():
                sums += np.frombuffer(packed, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(sums)], names=["cell", "total"])
    return total


def _measuring(centroids: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x = np.frombuffer(row["vectors"], np.int32).reshape(len(row["ids"]), -1).astype(np.int64)
                near = np.frombuffer(row["near"], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(near), pa.array(squared(x, centroids[near]))],
                                                 names=["id", "cluster", "distance"])
    return measure


def _next(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids in the middle of their vectors, rounded down; one without vectors stays."""
    k, dimensions = centroids.shape
    sums = np.zeros(k * (dimensions + 1), object)
    partial = blocks.select("sums").mapInArrow(_summing(len(sums)), "cell long, total long")
    for row in partial.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cell] = int(row.total)
    sums = sums.reshape(k, dimensions + 1)
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 8, rounds: int = 10,
                    dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster, squared distance from its centroid, and the sums of those distances, for each vector.

    Columns: the id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``. Components are multiplied by ``scale`` and rounded down
    first. The centroids start as the vectors whose ids have the smallest SHA-256
    digests of ``<seed>:<id>``. Vectors of another length, null ones and those with
    null, non-finite or huge components (2**27 or more after scaling) are left out.
    Repeated rows count each; rows without an id belong to clusters but start none.
    With fewer than ``k`` vectors, each is a centroid of its own at first.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    kept = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") == dimensions) & usable))
    first = (kept.where("id is not null").withColumn("digest", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
             .orderBy("digest", "vector").limit(k).collect())
    schema = f"{id_col} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.floor(scale * np.array([row.vector for row in first])).astype(np.int64)
    blocks, before = materialize(kept.mapInArrow(_packing(dimensions, scale), BLOCK), "vectors"), None
    for turn in range(rounds + 1):
        assigned = materialize(blocks.mapInArrow(_assigning(centroids, before), BLOCK), "vectors")
        discard(blocks)
        blocks = assigned
        if turn < rounds:
            before, centroids = centroids, _next(blocks, centroids)
    found = blocks.mapInArrow(_measuring(centroids), "id long, cluster int, distance long")
    inertia = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame([(c, total, sum(inertia.values()), digest(centroids[c])) for c, total in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", id_col).join(F.broadcast(clusters), "cluster").select(*[c.split()[0] for c in schema.split(", ")])


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vectors of 64 components in 8 clusters, after 10 rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
