"""Removal of byte strings that an earlier document already holds, by sharded suffix arrays.

The smallest 16-byte hash of every 50-byte string is its anchor. Equal strings
have equal anchors at equal distances, so strings whose anchor stands in one
document only need no comparison. A string around a shared anchor also holds 17
more bytes on one side of it; those 33 bytes decide which shard of the suffix
space compares the string. Neighbouring strings with one anchor and side form a
stretch. Whole copies of a stretch are found by their hashes. Text travels only
where stretches that differ share those 33 bytes, once for each distinct
stretch. Each shard sorts the suffixes of its stretches by
Larsson-Sadakane refinement, 8, 16, 32 and then 50 bytes deep; neighbours that
stay tied share a prefix of full length. A shard with more text than fits one
suffix array builds several and merges them by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exchange import (ANSWERS, DEALT, SHARD, among, answer, ask, deal, ids_of, in_other_shards, shard_texts,
                       unpack)
from .sequences import BYTE_CODES, covered, hash_runs, hash_words, run_starts, sliding_min, text_bytes

ANCHOR_BYTES = 16
ARRAY_BYTES = 1 << 20
BLOCK_BYTES = 1 << 19
#: Within a block, the low bits of an anchor hold its place.
PLACE = np.uint64((1 << 20) - 1)
#: What an answer to a shard holds: anchors that others share, stretches that a smaller id holds whole, stretches to
#: compare with others, and stretches that smaller ids hold in part.
SHARED, COPIED, OPEN, PARTLY = range(4)


def in_several(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which keys stand under several ids."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1])
    begins = np.flatnonzero(first)
    ends = np.append(begins[1:], len(order)) - 1
    out = np.empty(len(order), bool)
    out[order] = (ids[begins] != ids[ends])[np.cumsum(first) - 1]
    return out


class _Stretches:
    """Runs of neighbouring strings of one shard that share a document and an anchor."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, length: int):
        self.data, self.offsets = text_bytes(table[text_col])
        self.length, self.short = length, max(min(ANCHOR_BYTES, length), length - 63)
        at = run_starts(self.offsets, length)
        edges = np.zeros(len(at), bool)
        edges[self.offsets[:-1][self.offsets[:-1] < len(at)]] = True
        starts, places, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for a in range(0, len(at), BLOCK_BYTES):
            b = min(a + BLOCK_BYTES, len(at))
            hashes = hash_runs(BYTE_CODES[self.data[a:b + length - 1]], self.short) & ~PLACE
            least = sliding_min(hashes | np.arange(len(hashes), dtype=np.uint64), length - self.short + 1)
            inside = at[a:b]
            begins = np.flatnonzero(inside & (edges[a:b] | np.append(True, ~inside[:-1] | (least[1:] != least[:-1]))))
            starts.append(begins + a)
            places.append((least[begins] & PLACE).astype(np.int64) + a)
            anchors.append(least[begins] & ~PLACE)
        self.starts, self.places, self.anchors = (np.concatenate(x) for x in (starts, places, anchors))
        docs = np.searchsorted(self.offsets, self.starts, side="right") - 1
        after = np.append(self.starts[1:], len(self.data))
        self.counts = np.minimum(after, self.offsets[1:][docs] - length + 1) - self.starts
        self.ids = ids_of(table, id_col)[docs]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("starts", "places", "anchors", "counts", "ids"):
            setattr(self, name, getattr(self, name)[chosen])

    def split(self) -> None:
        """Part each run by the side of the anchor that holds more of the string, and key it by that side."""
        half = (self.length - self.short) // 2
        left = np.clip(self.places - half + 1 - self.starts, 0, self.counts)
        both = lambda x, y: np.stack([x, y], axis=1).ravel()
        keys = np.zeros((len(left), 2), np.uint64)
        some = left > 0
        keys[some, 0] = hash_words(self.data, self.places[some] - half, self.places[some] + self.short)
        some = left < self.counts
        keys[some, 1] = hash_words(self.data, self.places[some], self.places[some] + self.short + half)
        self.starts, self.counts = both(self.starts, self.starts + left), both(left, self.counts - left)
        self.places, self.ids, self.anchors = np.repeat(self.places, 2), np.repeat(self.ids, 2), keys.ravel()
        self.keep(self.counts > 0)

    def name(self) -> None:
        self.ends = self.starts + self.counts + self.length - 1
        self.hashes = hash_words(self.data, self.starts, self.ends)

    def first_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The run with the smallest id for each distinct text, and for every run that smallest id."""
        order = np.lexsort((self.ids, self.hashes))
        ranked = self.hashes[order]
        first = np.append(True, ranked[1:] != ranked[:-1]) if len(order) else np.zeros(0, bool)
        least = np.empty(len(order), np.int64)
        least[order] = self.ids[order[first]][np.cumsum(first) - 1]
        return order[first], least


def _refine(rank: np.ndarray, tied: np.ndarray, step: int) -> np.ndarray:
    """Sort groups of tied suffixes by the rank ``step`` bytes on; return those still tied."""
    if not len(tied):
        return tied
    keys = rank[tied].astype(np.uint64) << np.uint64(32) | rank[np.minimum(tied + step, len(rank) - 1)].astype(np.uint64)
    order = np.argsort(keys)
    keys, tied = keys[order], tied[order]
    groups = keys >> np.uint64(32)
    new = np.append(True, keys[1:] != keys[:-1])
    place = np.arange(len(keys))
    begin = np.maximum.accumulate(np.where(np.append(True, groups[1:] != groups[:-1]), place, 0))
    rank[tied] = groups.astype(np.int64) + np.maximum.accumulate(np.where(new, place, 0)) - begin
    return tied[~(new & np.append(new[1:], True))]


def suffix_ranks(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at ``starts`` by their first ``length`` bytes; equal strings have equal ranks."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(min(8, length)):
        keys = keys << np.uint64(8) | padded[i:i + len(text)]
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    tied = order[~(new & np.append(new[1:], True))]
    depth = min(8, length)
    while 2 * depth < length:
        tied = _refine(rank, tied, depth)
        depth *= 2
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    _refine(rank, tied[wanted[tied]], length - depth)
    return rank[starts]


class _SuffixArray:
    """The distinct strings of some stretches in sorted order, each with its smallest id."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int):
        ranks = suffix_ranks(text, starts, length)
        order = np.lexsort((ids, ranks))
        first = np.append(True, ranks[order][1:] != ranks[order][:-1])
        self.text, self.length, self.at = text, length, starts[order[first]]
        self.least = ids[order[first]]
        self.of = np.empty(len(starts), np.int64)
        self.of[order] = np.cumsum(first) - 1

    def strings(self) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.text, self.length)[self.at].copy().view(f"S{self.length}")[:, 0]

    def merge(self, other: "_SuffixArray") -> None:
        """Give both arrays the smaller id of every string that both hold."""
        own, theirs = self.strings(), other.strings()
        at = np.searchsorted(own, theirs)
        at[at == len(own)] = 0
        both = np.flatnonzero(own[at] == theirs)
        least = np.minimum(self.least[at[both]], other.least[both])
        self.least[at[both]], other.least[both] = least, least


def _sort_out(table: pa.Table) -> pa.Table:
    """Which stretches are copies of one with a smaller id, and which first copies must be compared with others."""
    keys, rows = unpack(table["keys"])
    hashes, ids = unpack(table["ids"], np.int64)[0].reshape(-1, 2).T
    order = np.lexsort((ids, hashes, keys))
    keys, rows, hashes, ids = keys[order], rows[order], hashes[order], ids[order]
    text = np.append(True, (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1]))
    late = ids > ids[text][np.cumsum(text) - 1]
    key = np.append(True, keys[1:] != keys[:-1])
    texts = np.add.reduceat(text, np.flatnonzero(key))[np.cumsum(key) - 1]
    hashes = hashes.astype(np.uint64)
    parts = [(late, COPIED), (~late & (texts > 1), OPEN)]
    return pa.concat_tables([t.append_column("kind", pa.array([k] * len(t), pa.int32()))
                             for t, k in ((answer(table, hashes[x], rows[x]), k) for x, k in parts)])


def _compare(table: pa.Table, length: int) -> pa.Table:
    """For each stretch with strings that a smaller id holds: its hash and a bit for each such string."""
    texts = [np.frombuffer(x, np.uint8) for x in table["texts"].to_pylist()]
    text = np.concatenate(texts)
    counts, rows = unpack(table["counts"], np.int32)
    ids, _ = unpack(table["ids"], np.int64)
    counts = counts.astype(np.int64)
    begins = np.cumsum(counts + length - 1) - (counts + length - 1)
    hashes = hash_words(text, begins, begins + counts + length - 1)
    order = np.lexsort((ids, hashes))
    first = np.append(True, hashes[order][1:] != hashes[order][:-1])
    chosen = np.sort(order[first])  # the distinct stretches, each for its smallest id
    sizes = (counts + length - 1)[chosen]
    blocks = (np.cumsum(sizes) - sizes) // ARRAY_BYTES
    arrays, late = [], np.zeros(len(counts), np.uint64)
    for block in np.unique(blocks):
        own = chosen[blocks == block]
        size = (counts + length - 1)[own]
        into = np.cumsum(size) - size
        source = np.repeat(begins[own] - into, size) + np.arange(size.sum())
        starts = np.repeat(into - (np.cumsum(counts[own]) - counts[own]), counts[own]) + np.arange(counts[own].sum())
        arrays.append((own, _SuffixArray(text[source], starts, np.repeat(ids[own], counts[own]), length)))
    for i, (_, one) in enumerate(arrays):
        for _, other in arrays[:i]:
            one.merge(other)
    for own, array in arrays:
        nth = np.arange(counts[own].sum()) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        bits = np.where(array.least[array.of] < np.repeat(ids[own], counts[own]), np.uint64(1) << nth.astype(np.uint64), np.uint64(0))
        late[own] = np.bitwise_or.reduceat(bits, np.cumsum(counts[own]) - counts[own])
    # copies of a stretch under larger ids are late as a whole
    late[order] = np.where(ids[order] > ids[order[first]][np.cumsum(first) - 1], ~np.uint64(0), late[order[first]][np.cumsum(first) - 1])
    some = late != 0
    hashes, late, rows = hashes[some], late[some], rows[some]
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.table({SHARD: table["shard"], "keys": pa.array([hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                     "late": pa.array([late[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def remove_shared_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with the bytes that no ``length``-byte string of a smaller id covers.

    Texts count as UTF-8 bytes, strings never cross texts, and all are judged on
    the input. Adds ``kept`` (the remaining bytes, which may cut a character in
    two), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), which
    replace columns of those names; all other columns stay. A null text counts
    as empty. Rows without an id share the largest one; rows that share an id
    never remove each other's bytes.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    sharded, shards = shard_texts(docs, id_col, text_col)
    columns = docs.columns

    def anchors(table: pa.Table) -> pa.Table:
        return deal(table[SHARD][0].as_py(), shards, np.unique(_Stretches(table, id_col, text_col, length).anchors))

    def kind(answers: pa.Table, wanted: int) -> pa.Table:
        return answers.filter(pa.compute.equal(answers["kind"], wanted))

    def around_shared_anchors(table: pa.Table, answers: pa.Table) -> _Stretches:
        found, shared = _Stretches(table, id_col, text_col, length), kind(answers, SHARED)
        found.keep(in_several(found.anchors, found.ids) | among(found.anchors, shared))
        found.split()
        found.name()
        return found

    def name(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return deal(0, 1, np.zeros(0, np.uint64))
        found = around_shared_anchors(table, answers)
        chosen, _ = found.first_ids()
        chosen = chosen[np.argsort(found.anchors[chosen], kind="stable")]
        named = np.stack([found.hashes[chosen].view(np.int64), found.ids[chosen]], axis=1)
        return deal(table[SHARD][0].as_py(), shards, found.anchors[chosen], named)

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"bucket": pa.array([], pa.int32()), "shard": pa.array([], pa.int32())} | {c: pa.array([], pa.binary()) for c in ("texts", "counts", "ids")})
        found = around_shared_anchors(table, answers)
        chosen, _ = found.first_ids()
        chosen = chosen[among(found.hashes[chosen], kind(answers, OPEN))]
        bucket = ((found.anchors[chosen] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        chosen, bucket = chosen[order], bucket[order]
        sizes = found.ends[chosen] - found.starts[chosen]
        ends = np.append(0, np.cumsum(sizes))
        text = found.data[np.repeat(found.starts[chosen] - ends[:-1], sizes) + np.arange(ends[-1])]
        to, a = np.unique(bucket, return_index=True)
        b = np.append(a[1:], len(bucket))
        part = lambda x, i, j: pa.array([x[m:n].tobytes() for m, n in zip(i, j)], pa.binary())
        return pa.table({"bucket": pa.array(to, pa.int32()), "shard": pa.array(np.full(len(to), table[SHARD][0].as_py()), pa.int32()),
                         "texts": part(text, ends[a], ends[b]), "counts": part(found.counts[chosen].astype(np.int32), a, b),
                         "ids": part(found.ids[chosen], a, b)})

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        late_rows = kind(answers, PARTLY)
        found = around_shared_anchors(table, answers)
        _, least = found.first_ids()
        keys, _ = unpack(late_rows["keys"])
        bits, _ = unpack(late_rows["late"])
        order = np.argsort(keys)
        keys, bits = keys[order], bits[order]
        masks = np.zeros(len(found.hashes), np.uint64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, found.hashes), len(keys) - 1)
            masks = np.where(keys[at] == found.hashes, bits[at], masks)
        masks[(found.ids > least) | among(found.hashes, kind(answers, COPIED))] = ~np.uint64(0)
        nth = np.arange(found.counts.sum()) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
        hit = np.repeat(masks, found.counts) >> nth.astype(np.uint64) & np.uint64(1) == 1
        starts = (np.repeat(found.starts, found.counts) + nth)[hit]
        gone = covered(starts, length, len(found.data))
        sums = np.append(0, np.cumsum(gone))[found.offsets]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = found.offsets[:-1][found.offsets[:-1] < len(gone)]
        begins[edges] = gone[edges]
        spans = np.append(0, np.cumsum(begins))[found.offsets]
        ends = found.offsets - sums
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(found.data[~gone])]).cast(pa.binary())
        return pa.table({c: table[c] for c in columns} | {"kept": kept, "n_bytes": np.diff(found.offsets), "n_removed": np.diff(sums), "n_spans": np.diff(spans)})

    grouped = sharded.groupBy(SHARD)
    tagged = lambda answers, kind: answers.withColumn("kind", F.lit(kind))
    shared = tagged(ask(grouped.applyInArrow(anchors, DEALT), in_other_shards), SHARED)
    named = grouped.cogroup(shared.groupBy(SHARD)).applyInArrow(name, DEALT)
    known = shared.unionByName(named.groupBy("bucket").applyInArrow(_sort_out, f"{ANSWERS}, kind int"))
    sent = grouped.cogroup(known.groupBy(SHARD)).applyInArrow(send, "bucket int, shard int, texts binary, counts binary, ids binary")
    late = sent.groupBy("bucket").applyInArrow(lambda t: _compare(t, length), f"{SHARD} int, keys binary, late binary")
    answers = known.withColumn("late", F.lit(None).cast("binary")).unionByName(tagged(late, PARTLY))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return grouped.cogroup(answers.groupBy(SHARD)).applyInArrow(removed, f"{schema}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def shared_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte counts and a digest of every document without the 50-byte strings of earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
