"""Exact ranked search: the best documents for every item of a query set, by a dual-tree search.

Items and documents are vectors over the items' terms: a term's weight times its
occurrences in the item, and its saturated occurrences in the document. The score
is their inner product, in whole numbers. Both sides form a hierarchy, ordered so
that vectors with the same rare terms share a node; a node holds the greatest
value of each coordinate below it. The product of two nodes bounds every score
between them, so when it is under the weakest k-th score of the node's items, the
whole batch is skipped and no result is lost.

Items travel to the documents in blocks of bounded size; documents never move.
Every task searches its documents with what it has found so far, and the best of
all tasks are merged. Terms are compared by hashes of 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.session import materialize

from .sequences import LOWER, find_words, hash_words, text_bytes

#: Terms are runs of ASCII letters, digits and everything beyond ASCII.
IN_TERM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

#: Bytes of item text that one pass over the documents carries to its tasks.
ITEM_BYTES = 4 << 20
BATCH_ROWS = 1024
#: Documents under one root, documents to a leaf, and leaves to a node above them.
TREE, LEAF, FANOUT = 2048, 32, 8
#: Items to a leaf, and cells of a tree's coordinates that are held at once.
ITEM_LEAF, CELLS = 8, 1 << 24

COUNTED = "doc_id long, n long, terms binary, counts binary"


def count_terms(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Terms of each text, and which entries of the sorted vocabulary it holds how often."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets, IN_TERM)
    hashes = hash_words(data, starts, ends)
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
    rows = np.searchsorted(bounds, known, side="right") - 1
    cells, counts = np.unique(rows * max(len(vocabulary), 1) + at[known], return_counts=True)
    rows, terms = np.divmod(cells, max(len(vocabulary), 1))
    edges = np.searchsorted(rows, np.arange(1, len(offsets) - 1))
    return np.diff(bounds), np.split(terms.astype(np.int32), edges), np.split(counts.astype(np.int32), edges)


@dataclass
class Items:
    """Some items as coordinates over the terms that they hold."""

    number: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def split(self) -> list[Items]:
        half = len(self.number) // 2
        return [Items(self.number[part], self.terms, self.weights[part]) for part in (slice(half), slice(half, None))]


@dataclass
class ItemGroup:
    """Items that are searched together: one entry for each term of each, until a task needs them as coordinates."""

    number: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def items(self) -> Items:
        weights = np.zeros((len(self.number), len(self.terms)), np.int64)
        weights[self.rows, self.columns] = self.weights
        return Items(self.number, self.terms, weights)


def item_groups(terms: list[np.ndarray], counts: list[np.ndarray], weight: np.ndarray) -> list[ItemGroup]:
    """Items in the order of their rarest terms, in groups whose terms fit a tree's cells and whose coordinates a quarter of them."""
    rarest = [int(t[np.argmax(weight[t])]) if len(t) else -1 for t in terms]
    groups, own, held = [], [], set()
    for i in [*np.argsort(rarest, kind="stable").tolist(), None]:
        if own and (i is None or len(held | set(terms[i].tolist())) * max(TREE, 4 * (len(own) + 1)) > CELLS):
            columns, flat = np.array(sorted(held), np.int64), np.concatenate([terms[item] for item in own])
            rows = np.repeat(np.arange(len(own)), [len(terms[item]) for item in own])
            groups.append(ItemGroup(np.array(own), columns, rows, np.searchsorted(columns, flat),
                                    weight[flat] * np.concatenate([counts[item] for item in own])))
            own, held = [], set()
        if i is not None and len(terms[i]):
            own.append(i)
            held |= set(terms[i].tolist())
    return groups


class Best:
    """The best ``k`` documents found for each item, and the weakest of their scores."""

    def __init__(self, items: int, k: int):
        self.scores, self.docs, self.given = np.zeros((items, k), np.int64), np.zeros((items, k), np.int64), np.zeros((items, k), bool)

    def weakest(self, items: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[items, -1], 1)

    def enter(self, item: int, scores: np.ndarray, docs: np.ndarray, given: np.ndarray) -> None:
        scores, docs, given = (np.append(x[item], y) for x, y in ((self.scores, scores), (self.docs, docs), (self.given, given)))
        first = np.lexsort((docs, ~given, -scores))[:self.scores.shape[1]]
        self.scores[item], self.docs[item], self.given[item] = scores[first], docs[first], given[first]


class Tree:
    """Documents (rows of ``values`` over the items' terms), and above them nodes with the greatest values below."""

    def __init__(self, values: np.ndarray, docs: np.ndarray, given: np.ndarray):
        self.values, self.docs, self.given = values, docs, given
        self.levels, width = [(np.arange(len(values) + 1), values)], LEAF
        while len(self.levels[-1][1]) > 1:
            edges = np.append(np.arange(0, len(self.levels[-1][1]), width), len(self.levels[-1][1]))
            self.levels.append((edges, np.maximum.reduceat(self.levels[-1][1], edges[:-1], axis=0)))
            width = FANOUT
        if len(self.levels) == 1:
            self.levels.append((np.array([0, len(values)]), values))

    def search(self, items: Items, best: Best) -> None:
        """Enter the documents that belong to the items' best."""
        self._visit(items, len(self.levels) - 1, np.arange(len(self.levels[-1][1])), best)

    def _visit(self, node: Items, level: int, parts: np.ndarray, best: Best) -> None:
        held = np.flatnonzero(node.weights.any(axis=0))
        exact = self.values.dtype
        top = node.weights[:, held].max(axis=0).astype(exact)
        bounds = self.levels[level][1][np.ix_(parts, held)] @ top
        order = np.argsort(-bounds, kind="stable")
        parts, bounds = parts[order], bounds[order]
        few = len(node.number) <= ITEM_LEAF
        if few and level == 1:
            weights = node.weights[:, held].astype(exact)
            for at in range(0, len(parts), FANOUT):
                now = parts[at:at + FANOUT][bounds[at:at + FANOUT] >= best.weakest(node.number).min()]
                if not len(now):
                    return
                rows = np.concatenate([np.arange(self.levels[1][0][p], self.levels[1][0][p + 1]) for p in now])
                scores = (self.values[np.ix_(rows, held)] @ weights.T).astype(np.int64)
                for item, own, least in zip(node.number, scores.T, best.weakest(node.number)):
                    good = own >= least
                    if good.any():
                        best.enter(item, own[good], self.docs[rows[good]], self.given[rows[good]])
            return
        parts = parts[bounds >= best.weakest(node.number).min()]
        if not len(parts):
            return
        if level > 1:
            level -= 1
            edges = self.levels[level + 1][0]
            parts = np.concatenate([np.arange(edges[p], edges[p + 1]) for p in parts])
        for part in [node] if few else node.split():
            self._visit(part, level, parts, best)


def saturated(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term's occurrences in a text of some length are worth: more, but ever less more."""
    norm = 75 + 25 * lengths * documents // terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


def _counting(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                n, terms, counts = count_terms(batch.column("text"), vocabulary)
                packed = lambda parts: pa.array([p.tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), packed(terms), packed(counts)],
                                                 names=["doc_id", "n", "terms", "counts"])
    return count


def _holders(size: int):
    """How many texts of a partition hold each term."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])
    return holders


def _searching(groups: list[ItemGroup], ids: pa.Array, weight: np.ndarray, documents: int, terms: int, k: int):
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), TREE):
                waiting.append(batch.slice(at, TREE))
                rows += len(waiting[-1])
                if rows >= TREE:
                    yield pa.Table.from_batches(waiting)
                    waiting, rows = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        column = np.full(len(weight), -1, np.int64)
        for table in trees(batches):
            held = [np.frombuffer(x, np.int32) for x in table["terms"].to_pylist()]
            counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).astype(np.int64)
            sizes = np.array([len(x) for x in held])
            rarest = np.array([x[np.argmax(weight[x])] if len(x) else -1 for x in held])
            place = np.empty(len(held), np.int64)
            place[np.argsort(rarest, kind="stable")] = np.arange(len(held))
            docs, given = np.empty(len(held), np.int64), np.empty(len(held), bool)
            docs[place], given[place] = table["doc_id"].fill_null(0).to_numpy(), table["doc_id"].is_valid().to_numpy()
            flat, rows = np.concatenate(held), np.repeat(place, sizes)
            worth = saturated(counts, np.repeat(table["n"].to_numpy(), sizes), documents, terms)
            for items in (group.items() for group in groups):
                exact = np.float64 if int(items.weights.sum(axis=1).max()) * int(worth.max(initial=0)) < 1 << 53 else np.int64
                column[items.terms] = np.arange(len(items.terms))
                own = column[flat] >= 0
                step = max(LEAF, CELLS // len(items.terms))
                for at in range(0, len(held), step):
                    now = own & (rows >= at) & (rows < at + step)
                    values = np.zeros((min(step, len(held) - at), len(items.terms)), exact)
                    values[rows[now] - at, column[flat[now]]] = worth[now]
                    Tree(values, docs[at:at + step], given[at:at + step]).search(items, best)
                column[items.terms] = -1
        item, place = np.nonzero(best.scores > 0)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item)), pa.array(best.docs[item, place], mask=~best.given[item, place]), pa.array(best.scores[item, place])],
            names=["item_id", "doc_id", "score"])
    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` documents with the highest scores above 0 for each item.

    Equal scores rank by id, rows without an id last. Every row of ``docs`` is a
    document, repeated ones too. Texts without terms, null among them, are never
    found and don't count as documents; items without terms have no result. Rows
    of ``items`` that share an id are one item with the terms of its different
    texts. Other columns of either table are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    kind = asked.schema["item_id"].dataType.simpleString()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ITEM_BYTES)
    found = [_rank_for(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k, kind) for block in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_for(texts: DataFrame, asked: DataFrame, k: int, kind: str) -> DataFrame:
    """The best documents of every task for one block of items."""
    table = asked.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")).toArrow()
    data, offsets = text_bytes(table["text"])
    starts, ends, _ = find_words(LOWER[data], offsets, IN_TERM)
    vocabulary = np.unique(hash_words(LOWER[data], starts, ends))
    _, item_terms, item_counts = count_terms(table["text"], vocabulary)
    counted = materialize(texts.mapInArrow(_counting(vocabulary), COUNTED), "terms")
    documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counted.select("terms").mapInArrow(_holders(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        frequency[row.term] = row.df
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    groups = item_groups(item_terms, item_counts, weight)
    ids = table["item_id"].combine_chunks()
    return counted.where(F.octet_length("terms") > 0).mapInArrow(
        _searching(groups, ids, weight, documents, terms, k), f"item_id {kind}, doc_id long, score long")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return rank_documents(read("documents"), read("benchmark"))
