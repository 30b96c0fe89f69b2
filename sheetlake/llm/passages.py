"""Removal of passages that repeat anywhere in a corpus, found by seeds and extension.

Winnowing picks the smallest five-word hash of every window as its seed, so
equal windows have equal seeds wherever they stand. Shards exchange only their
distinct seeds. Where a seed occurs in several shards, the match is extended to
both sides, window by window, by comparing the hashes of the whole windows
around it; runs of matching windows are the maximal repeats over the length
threshold. Inside a shard all windows are compared directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exchange import (DEALT, SHARD, among, ask, deal, earlier_elsewhere, ids_of, in_id_order, in_other_shards,
                       shard_texts)
from .sequences import covered, find_words, hash_runs, hash_words, run_starts, sliding_min, text_bytes

SEED_WORDS = 5


class _Windows:
    """The windows of one shard's texts, in the order of ids and positions."""

    def __init__(self, table: pa.Table, text_col: str, length: int):
        self.data, self.offsets = text_bytes(table[text_col])
        self.starts, self.ends, self.bounds = find_words(self.data, self.offsets)
        words = hash_words(self.data, self.starts, self.ends)
        self.at = np.flatnonzero(run_starts(self.bounds, length))
        self.hashes = hash_runs(words, length)[self.at]
        short = min(SEED_WORDS, length)
        self.seeds = sliding_min(hash_runs(words, short), length - short + 1)[self.at]

    def first(self) -> tuple[np.ndarray, np.ndarray]:
        """Indices that order the windows by hash, and which of those are the first of their hash."""
        order = np.argsort(self.hashes, kind="stable")
        ranked = self.hashes[order]
        return order, np.append(True, ranked[1:] != ranked[:-1]) if len(order) else np.zeros(0, bool)


def join_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends = starts[kept], ends[kept]
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts] += 1
    np.subtract.at(marks, ends, 1)
    take = np.cumsum(marks[:-1], dtype=np.int8) > 0
    text = data.copy()
    gaps = ends[ends < len(data)]
    gaps = gaps[~take[gaps]]  # a word may end where the next text begins
    text[gaps], take[gaps] = 32, True
    # the space after a text's last kept word goes; that place may also belong to the next text
    words = np.searchsorted(starts, offsets)
    some = words[:-1] < words[1:]
    tails = ends[words[1:][some] - 1]
    tails = tails[tails < len(data)]
    take[tails[text[tails] == 32]] = False
    sums = np.append(0, np.cumsum(take))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sums[offsets].astype(np.int64)),
                                            pa.py_buffer(text[take])).cast(pa.string())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``docs`` without the words of any ``length``-word passage that already stands earlier.

    Earlier means in a row with a smaller id, or further up in the same one.
    Words are runs of anything but ASCII white space. Windows are judged on the
    texts as given, not on what removal leaves. The result has all columns of
    ``docs``, with the kept words joined by one space as text, and ``n_words``
    and ``n_removed``, which replace columns of those names. A null text becomes
    an empty one with no words. Rows without an id come last; rows that share an
    id are read one after another, in the order of their texts. Of repeated rows
    one keeps its words.
    """
    docs = docs.drop("n_words", "n_removed")
    sharded, shards = shard_texts(docs, id_col, text_col)

    def seeds(table: pa.Table) -> pa.Table:
        return deal(table[SHARD][0].as_py(), shards, np.unique(_Windows(table, text_col, length).seeds))

    def candidates(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return deal(0, 1, np.zeros(0, np.uint64))
        table = in_id_order(table, id_col, text_col)
        windows = _Windows(table, text_col, length)
        order, first = windows.first()
        order = order[first]
        order = order[among(windows.seeds[order], shared)]
        rows = np.searchsorted(windows.bounds, windows.at[order], side="right") - 1
        return deal(table[SHARD][0].as_py(), shards, windows.hashes[order], ids_of(table, id_col)[rows])

    columns = docs.columns

    def removed(table: pa.Table, late: pa.Table) -> pa.Table:
        table = in_id_order(table, id_col, text_col)
        windows = _Windows(table, text_col, length)
        order, first = windows.first()
        repeats = np.zeros(len(order), bool)
        repeats[order] = ~first
        repeats |= among(windows.hashes, late)
        gone = covered(windows.at[repeats], length, len(windows.starts))
        text = join_words(windows.data, windows.offsets, windows.starts, windows.ends, ~gone)
        sums = np.append(0, np.cumsum(gone))[windows.bounds]
        out = {c: text if c == text_col else table[c] for c in columns}
        return pa.table(out | {"n_words": np.diff(windows.bounds), "n_removed": np.diff(sums)})

    grouped = sharded.groupBy(SHARD)
    shared = ask(grouped.applyInArrow(seeds, DEALT), in_other_shards)
    late = ask(grouped.cogroup(shared.groupBy(SHARD)).applyInArrow(candidates, DEALT), earlier_elsewhere)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return grouped.cogroup(late.groupBy(SHARD)).applyInArrow(removed, f"{schema}, n_words bigint, n_removed bigint")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of every document after passages of 20 words seen earlier are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
