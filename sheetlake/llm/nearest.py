"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table rounds a few Gaussian projections of a vector to a bucket. The
difference of two vectors' projections is Gaussian with their distance as its
spread, so for a query every bucket has an estimated chance to hold a near
neighbour. A query visits buckets in the order of that chance until their sum is
high enough. Candidates of all tables are merged after exact scoring.

Neighbours have the largest inner product, not the smallest distance. So before
hashing, stored vectors get one more component that brings all to the largest
length, and queries are scaled to that length: then the two orders agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetlake.session import materialize

from .sequences import mix

#: At most this many vectors, the first by the hash of their ids, set bucket widths and the typical distance.
SAMPLE = 8_000
TABLES, PROJECTIONS = 2, 2
#: The share of near neighbours that a query's buckets in one table should hold.
CHANCE = 0.88
BUCKET_VECTORS = 16_384
#: At most about this many queries meet a part of a bucket in one group.
QUERY_VECTORS = 16_384
ROWS_A_BLOCK = 64


def lengthened(x: np.ndarray, length: float) -> np.ndarray:
    """Stored vectors with one more component, which brings each to ``length``."""
    return np.column_stack([x, np.sqrt(np.maximum(length ** 2 - np.einsum("nd,nd->n", x, x), 0))])


def levelled(q: np.ndarray, length: float) -> np.ndarray:
    """Queries scaled to ``length``, with nothing in the added component."""
    q = q / np.abs(q).max(axis=1, keepdims=True)
    return np.column_stack([q * (length / np.linalg.norm(q, axis=1, keepdims=True)), np.zeros(len(q))])


@dataclass
class Hashing:
    """Projections, bucket width and offsets of every table, and the typical distance of a near neighbour."""

    directions: np.ndarray  # table, projection, dimension
    offsets: np.ndarray
    width: float
    span: int
    distance: float

    def place(self, x: np.ndarray) -> np.ndarray:
        """Projections in units of the bucket width: table, row, projection."""
        return np.einsum("tpd,nd->tnp", self.directions, x) / self.width + self.offsets[:, None]

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket numbers by table and row; the outermost ones reach to infinity."""
        cells = np.clip(np.floor(self.place(x)), -self.span, self.span - 1).astype(np.int64) + self.span
        return cells @ (2 * self.span) ** np.arange(cells.shape[2])

    def probes(self, x: np.ndarray, chance: float) -> list[list[np.ndarray]]:
        """For every table and row, the buckets to visit, most promising first."""
        edges = np.arange(-self.span, self.span + 1, dtype=float)
        edges[[0, -1]] = -np.inf, np.inf
        normal = np.vectorize(math.erf, otypes=[float])
        reach = normal((edges - self.place(x)[..., None]) * self.width / (self.distance * math.sqrt(2)))
        odds = np.diff(reach, axis=-1) / 2  # table, row, projection, cell
        every = odds[:, :, 0]
        for p in range(1, odds.shape[2]):
            every = (odds[:, :, p][..., None] * every[:, :, None, :]).reshape(*every.shape[:2], -1)
        order = np.argsort(-every, axis=-1, kind="stable")
        held = np.cumsum(np.take_along_axis(every, order, -1), axis=-1)
        enough = np.full(held.shape[:2], held.shape[2]) if chance >= 1 else (held < chance).sum(axis=-1) + 1
        return [[row[:n] for row, n in zip(table, counts)] for table, counts in zip(order, enough)]


def fit_hashing(sample: np.ndarray, length: float, total: int, k: int, seed: int = 7) -> Hashing:
    """Choose widths and the typical distance of the k-th neighbour from sampled vectors; ``length`` is the largest of all."""
    rng = np.random.default_rng(seed)
    some, sample = levelled(sample[:200], length), lengthened(sample, length)
    directions = rng.standard_normal((TABLES, PROJECTIONS, sample.shape[1]))
    width = float(np.einsum("tpd,nd->tpn", directions, sample - sample.mean(axis=0)).std()) or 1.0
    near = np.sort(some @ sample.T, axis=1)[:, ::-1]
    rank = min(max(1, round(k * len(sample) / max(total, 1))), near.shape[1] - 1)
    distance = float(np.sqrt(np.maximum(np.quantile(2 * length ** 2 - 2 * near[:, rank], 0.9), 1e-12)))
    return Hashing(directions, rng.random((TABLES, PROJECTIONS)) - 0.5, width, 3, max(distance, 1e-3 * width))


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's k rows of largest product, ties to the smaller id."""
    stack = lambda t: np.stack(t["vector"].to_numpy()).astype(np.float64)
    ids, q_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    x, ids, q = stack(rows)[order], ids[order], stack(queries)
    found = []
    for a in range(0, len(q), ROWS_A_BLOCK):
        rough = q[a:a + ROWS_A_BLOCK] @ x.T
        rough[q_ids[a:a + ROWS_A_BLOCK, None] == ids[None]] = -np.inf
        if len(ids) > k:
            least = np.partition(rough, -k, axis=1)[:, -k] - 1e-9 * (1 + np.abs(rough).max(where=np.isfinite(rough), initial=0))
        else:
            least = np.full(len(rough), -np.finfo(float).max)
        row, col = np.nonzero((rough >= least[:, None]) & np.isfinite(rough))
        score = (q[a + row] * x[col]).sum(axis=1)
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((q_ids[a + row[keep]], ids[col[keep]], score[keep]))
    q_out, out, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": q_out, "vec_id": out, "score": score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, chance: float = CHANCE) -> DataFrame:
    """The ``k`` nearest found rows of ``vectors`` for each of ``queries``, both with vec_id and embedding.

    Nearest is the largest inner product; a row never finds its own id, and ties
    go to the smaller one. Returns query_id, rank from 1, vec_id and score.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part, nor do rows without an id; of rows that
    share an id only one counts. A query's k-th neighbour may be missed, with a
    chance set by ``chance``, the share of neighbours expected in each table.
    """
    spark = vectors.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        usable = df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        return usable.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).dropDuplicates(["id"])

    rows = materialize(valid(vectors), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    asked = valid(queries).where(F.size("vector") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    length = math.sqrt(rows.agg(F.max(square)).first()[0])
    hashing = fit_hashing(np.stack(sample.to_numpy()), length, sizes["count"], k)
    if sizes["count"] <= k + 1:
        chance = 1  # every row is among the nearest
    parts = max(1, -(-sizes["count"] // (BUCKET_VECTORS * 4)))

    turns = max(1, -(-queries.count() // QUERY_VECTORS))

    def store(batches):
        for batch in batches:
            found = hashing.buckets(lengthened(np.stack(batch.column("vector").to_numpy(zero_copy_only=False)), length))
            part = batch.column("id").to_numpy() % parts
            for table, bucket in enumerate(found):
                for turn in range(turns):
                    yield pa.RecordBatch.from_arrays([pa.array(((table * (1 << 20) + bucket) * parts + part) * turns + turn), batch.column("id"), batch.column("vector")], names=["bucket", "id", "vector"])

    def visit(batches):
        for whole in batches:
            for at in range(0, len(whole), ROWS_A_BLOCK):
                batch = whole.slice(at, ROWS_A_BLOCK)
                for table, own in enumerate(hashing.probes(levelled(np.stack(batch.column("vector").to_numpy(zero_copy_only=False)), length), chance)):
                    bucket = np.repeat(np.concatenate(own) + table * (1 << 20), parts) * parts + np.tile(np.arange(parts), sum(map(len, own)))
                    of = pa.array(np.repeat(np.arange(len(own)), [len(x) * parts for x in own]))
                    turn = (mix(batch.column("id").to_numpy().view(np.uint64)) % np.uint64(turns)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(bucket * turns + turn[of]), batch.column("id").take(of), batch.column("vector").take(of)], names=["bucket", "id", "vector"])

    schema = "bucket long, id long, vector array<double>"

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _best(asked, stored, k)

    found = asked.mapInArrow(visit, schema).groupBy("bucket").cogroup(rows.mapInArrow(store, schema).groupBy("bucket")).applyInArrow(search, result)
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
