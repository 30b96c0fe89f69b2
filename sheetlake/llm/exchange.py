"""Sharded texts, and packed key exchanges between their shards.

Corpus-wide questions about billions of small keys ("does this run of words
occur in another shard?") would drown in per-row costs if every key were a row.
Here each shard sorts its keys and deals them, as packed arrays, to buckets by
key range; a bucket answers each shard with the keys that meet a condition.
Spark moves the packed rows, so the work spreads over as many tasks as there
are shards and buckets, and both grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = "__shard"
SHARD_BYTES = 4 << 20
DEALT = "bucket int, shard int, keys binary, ids binary"
ANSWERS = f"{SHARD} int, keys binary"


def shard_texts(docs: DataFrame, id_col: str, text_col: str, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a shard number, about ``shard_bytes`` of text to a shard, and the number of shards.

    Rows with equal ids share a shard, so ids alone order the shards' contents.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(least, -(-total // shard_bytes))
    return docs.withColumn(SHARD, F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int")), shards


def in_id_order(table: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """Rows by id, rows without one last, rows that share an id by their text."""
    return table.take(pa.compute.sort_indices(table, sort_keys=[(id_col, "ascending"), (text_col, "ascending")]))


def ids_of(table: pa.Table, id_col: str) -> np.ndarray:
    """Ids as integers; a missing one counts as the largest."""
    return pa.compute.fill_null(table[id_col].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()


def deal(shard: int, buckets: int, keys: np.ndarray, ids: np.ndarray | None = None) -> pa.Table:
    """Packed rows of sorted ``keys``, one for each bucket that gets any."""
    edges = np.searchsorted(keys >> np.uint64(32), (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets))
    edges[-1] = len(keys)
    full = np.flatnonzero(edges[:-1] < edges[1:])
    part = lambda x: [x[edges[b]:edges[b + 1]].tobytes() for b in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "shard": pa.array(np.full(len(full), shard), pa.int32()),
                     "keys": pa.array(part(keys), pa.binary()),
                     "ids": pa.array([None] * len(full) if ids is None else part(ids), pa.binary())})


def unpack(column, kind=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of packed arrays, and the row that each came from."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist() if x is not None]
    if not parts:
        return np.zeros(0, kind), np.zeros(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def answer(table: pa.Table, keys: np.ndarray, rows: np.ndarray) -> pa.Table:
    """One packed row for each shard row that gets any of ``keys``."""
    order = np.argsort(rows, kind="stable")
    keys, rows = keys[order], rows[order]
    to, begins = np.unique(rows, return_index=True)
    ends = np.append(begins[1:], len(rows))
    return pa.table({SHARD: table["shard"].take(pa.array(to)).combine_chunks() if len(to) else pa.array([], pa.int32()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())})


def in_other_shards(table: pa.Table) -> pa.Table:
    """Keys that several shards hold, to each of them."""
    keys, rows = unpack(table["keys"])
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    ends = np.append(True, keys[1:] != keys[:-1]), np.append(keys[1:] != keys[:-1], True)
    shared = ~(ends[0] & ends[1])[:len(keys)]
    return answer(table, keys[shared], rows[shared])


def earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Keys for which another shard named a smaller id, to each shard that named a larger one."""
    keys, rows = unpack(table["keys"])
    ids, _ = unpack(table["ids"], np.int64)
    order = np.lexsort((ids, keys))
    keys, rows, ids = keys[order], rows[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    late = ids > ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else first
    return answer(table, keys[late], rows[late])


def ask(dealt: DataFrame, question) -> DataFrame:
    """Answer a question about packed keys, bucket by bucket."""
    return dealt.groupBy("bucket").applyInArrow(question, ANSWERS)


def among(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which of ``keys`` the packed answers hold."""
    held = np.sort(unpack(answers["keys"])[0])
    if not len(held) or not len(keys):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(held, keys)
    at[at == len(held)] = 0
    return held[at] == keys
