"""Near-duplicate texts: a Jaccard join of word shingles over a forest of count-vector R-trees.

A text is the set of its five-word shingles. Hashing them into groups gives the
text a point, its count in each group. Two sets share at most the sum of the
smaller counts, and what lies in two boxes at most that of their upper corners,
so an R-tree join drops whole boxes that can't reach the required overlap. Pairs
that it lets pass meet a sharper bound, from sketches of which shingles differ.

One tree over a corpus would compare most boxes, so candidates come from a
forest: sets similar enough must share one of their few smallest shingles, and
each such shingle defines a tree. First every member of a tree is tried against
one other, chosen by one of several orders, so that a text of a large group meets
a few different ones. Then larger trees are joined box by box, and each text is
tried against the few from other components whose points promise most. What all those
links join needs no further search. Every pair that is left between components
is listed: those of the few members of a one-leaf tree, and those of larger trees
from another join of their boxes. Surviving pairs are verified on the full
sets, so no link is lost and copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.components import connected_components
from sheetlake.session import discard, materialize

from .exchange import DEALT, deal, unpack
from .sequences import LOWER, Sketches, find_words, hash_runs, hash_words, mix, sketch_of, text_bytes

SHINGLE = 5
GROUPS = 128
#: Fewest bits of a sketch; larger sets have at least as many bits as members.
SKETCH = 1024
LEAF = 32
#: Orders that choose the member which a large tree's others are tried against.
ORDERS = np.uint64(8)
#: How many of the most promising others a text is tried against before all pairs are listed.
PROMISING = 4
BATCH_ROWS = 512
#: About how many of the smallest shingles one task sorts into trees.
BUCKET_KEYS = 2_000_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    runs = hash_runs(words, SHINGLE)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a:b - SHINGLE + 1]))
        else:
            out.append(mix(hash_runs(words[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def set_class(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def point_of(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many of the shingles fall into each group."""
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint32)


def pack_point(point: np.ndarray) -> bytes:
    """The counts in as few bytes each as the largest needs."""
    return point.astype(np.min_scalar_type(point.max())).tobytes()


def unpack_points(packed: list[bytes]) -> np.ndarray:
    """One row of counts for each packed point."""
    return np.stack([np.frombuffer(x, f"u{len(x) // GROUPS}") for x in packed])


def _describe(percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                sets = shingle_sets(batch.column("text"))
                sizes = [len(s) for s in sets]
                prefix = [s[:n - -(-percent * n // 100) + 1] for s, n in zip(sets, sizes)]
                points = [point_of(s, GROUPS) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([set_class(s) for s in sets], pa.int64()),
                     pa.array([p.tobytes() for p in prefix], pa.binary()), pa.array([pack_point(p) for p in points], pa.binary()),
                     pa.array([sketch_of(s, max(SKETCH, 1 << len(s).bit_length())).tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "n", "class", "prefix", "point", "sketch"])
    return describe


def _spread(buckets: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = unpack(batch.column("prefix"))
            keys = mix(keys)
            order = np.argsort(keys)
            classes = batch.column("class").to_numpy()[rows[order]]
            yield from deal(0, buckets, keys[order], classes).to_batches()
    return spread


def _trees(table: pa.Table) -> pa.Table:
    """Pairs of members of trees with one leaf, and the members of larger trees next to a chosen one.

    Trees with the same members count once. ``tried`` marks pairs with the chosen member.
    """
    keys, _ = unpack(table["keys"])
    classes, _ = unpack(table["ids"], np.int64)
    order = np.lexsort((mix(classes.view(np.uint64) ^ mix(keys % ORDERS)), keys))
    keys, classes = keys[order], classes[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(begins, len(keys)))
    names = np.add.reduceat(mix(classes.view(np.uint64)), begins)
    _, first = np.unique(names, return_index=True)
    begins, sizes, names = begins[first], sizes[first], names[first].view(np.int64)
    pairs = [np.zeros((0, 3), np.int64)]
    for size in range(2, LEAF + 1):
        members = np.sort(classes[begins[sizes == size][:, None] + np.arange(size)], axis=1)
        x, y = np.triu_indices(size, 1)
        pairs.append(np.stack([members[:, x].ravel(), members[:, y].ravel(), np.tile(x == 0, len(members))], axis=1))
    pairs = np.concatenate(pairs)
    pairs = pairs[np.lexsort((-pairs[:, 2], pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1))[:len(pairs)]]
    large = sizes > LEAF
    begins, sizes, names = begins[large], sizes[large], names[large]
    at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return pa.table({"tree": pa.array(np.append(np.zeros(len(pairs), np.int64), np.repeat(names, sizes)), mask=np.arange(len(pairs) + len(at)) < len(pairs)),
                     "a": np.append(pairs[:, 0], np.repeat(classes[begins], sizes)), "b": np.append(pairs[:, 1], classes[at]),
                     "tried": np.append(pairs[:, 2] == 1, np.ones(len(at), bool))})


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of two sets of these sizes that reaches the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles such sets may hold alone, in all."""
    return a + b - 2 * _needed(a, b, percent)


def tree_join(points: np.ndarray, sizes: np.ndarray, components: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from different components whose points allow the similarity, found by joining an R-tree with itself."""
    def build(own: np.ndarray):
        box = points[own].max(axis=0), sizes[own].min(), sizes[own].max(), components[own].min(), components[own].max()
        if len(own) <= LEAF:
            return own, None, box
        spread = np.ptp(points[own], axis=0)
        order = own[np.argsort(sizes[own] if np.ptp(sizes[own]) > spread.max() else points[own, spread.argmax()], kind="stable")]
        half = len(own) // 2
        return own, (build(order[:half]), build(order[half:])), box

    root = build(np.arange(len(sizes)))
    todo = [(root, root)]
    while todo:
        left, right = todo.pop()
        (a, parts_a, (top_a, min_a, max_a, low_a, high_a)), (b, parts_b, (top_b, min_b, max_b, low_b, high_b)) = left, right
        if low_a == high_a == low_b == high_b or 100 * max_a < percent * min_b or 100 * max_b < percent * min_a:
            continue
        if np.minimum(top_a, top_b).sum(dtype=np.int64) < _needed(min_a, min_b, percent):
            continue
        if left is right and parts_a:
            todo += [(parts_a[0], parts_a[0]), (parts_a[1], parts_a[1]), (parts_a[0], parts_a[1])]
        elif parts_a and (not parts_b or len(a) >= len(b)):
            todo += [(part, right) for part in parts_a]
        elif parts_b:
            todo += [(left, part) for part in parts_b]
        else:
            narrow = min(max_a, max_b) < 1 << 16
            bound = np.minimum(points[a][:, None], points[b][None]).sum(axis=2, dtype=np.uint16 if narrow else np.int64)
            fits = (bound >= _needed(sizes[a][:, None], sizes[b][None], percent)) & (components[a][:, None] != components[b][None])
            x, y = np.nonzero(np.triu(fits, 1) if left is right else fits)
            if len(x):
                yield a[x], b[y]


def keep_best(best: tuple[np.ndarray, np.ndarray], x: np.ndarray, y: np.ndarray, promise: np.ndarray) -> None:
    """Enter pairs into each ``x``'s short list of the most promising ``y``."""
    values, others = best
    order = np.lexsort((-promise, x))
    x, y, promise = x[order], y[order], promise[order]
    place = np.arange(len(x)) - np.searchsorted(x, x)
    for turn in range(min(values.shape[1], int(place.max(initial=-1)) + 1)):
        now = place == turn
        own = x[now]
        worst = values[own].argmin(axis=1)
        better = promise[now] > values[own, worst]
        values[own[better], worst[better]] = promise[now][better]
        others[own[better], worst[better]] = y[now][better]


def _within_bound(percent: int):
    """Drop pairs whose sizes and sketches rule out the similarity."""
    def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                rows = np.arange(len(batch))
                sketches = Sketches(batch.column("sketch_a").to_pylist() + batch.column("sketch_b").to_pylist())
                fits = sketches.differ(rows, rows + len(batch)) <= _most_apart(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(fits))
    return allowed


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))
    return verify


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links reach) for every row.

    Texts link when their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths. Only A-Z are lower-cased; words are runs of anything
    but ASCII white space. A text without words has no shingles and no links. A
    row without an id never names a component, but belongs to that of equal
    texts; its own is null if it has none. Repeated rows stay, in one component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInArrow(_describe(percent), "doc_id long, n long, class long, prefix binary, point binary, sketch binary"), "shingles")
    classes = rows.where("n > 0").groupBy("class").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("point").alias("point"), F.first("sketch").alias("sketch"))
    prefixes = (rows.agg(F.sum("n")).first()[0] or 0) * (100 - percent) // 100
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-prefixes // BUCKET_KEYS))
    dealt = classes.select("class", "prefix").mapInArrow(_spread(buckets), DEALT)
    trees = materialize(dealt.groupBy("bucket").applyInArrow(_trees, "tree long, a long, b long, tried boolean"), "trees")
    points = materialize(classes.select("class", "n", "point", "sketch"), "points")
    described, rows = rows, materialize(rows.select("doc_id", "n", "class"), "classes")
    discard(described)  # most of the disk, and trees and points hold what the search needs

    decided: list[DataFrame] = []

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that link, of those that no earlier call has decided."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for earlier in decided:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        decided.append(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        owners = materialize(rows.where("doc_id is not null").join(wanted, "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id")), "owners")

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), BATCH_ROWS):
                    batch = whole.slice(at, BATCH_ROWS)
                    own = shingle_sets(batch.column("text"))
                    made = pa.RecordBatch.from_arrays([batch.column("class"), pa.array([s.tobytes() for s in own], pa.binary())], names=["class", "set"])
                    yield made.filter(pa.compute.equal(pa.array([set_class(s) for s in own], pa.int64()), batch.column("class")))

        found = texts.join(owners, "doc_id").select("class", "text").mapInArrow(sets, "class long, set binary")
        found = materialize(found.dropDuplicates(["class"]), "sets")

        both = pairs
        for x in ("a", "b"):
            both = both.join(found.select(F.col("class").alias(x), F.col("set").alias(f"set_{x}")), x)
        links = materialize(both.select("a", "b", "set_a", "set_b").mapInArrow(_verify(percent), "a long, b long"), "links")
        for copy in (owners, found):
            discard(copy)
        return links

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes and sketches allow the similarity."""
        sizes = lambda x: points.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"))
        sketches = lambda x: points.select(F.col("class").alias(x), F.col("sketch").alias(f"sketch_{x}"))
        sized = pairs.select("a", "b").distinct().join(sizes("a"), "a").join(sizes("b"), "b").where(f"100 * n_a >= {percent} * n_b and 100 * n_b >= {percent} * n_a")
        return sized.join(sketches("a"), "a").join(sketches("b"), "b").mapInArrow(_within_bound(percent), "a long, b long")

    band = F.floor(F.log("n") / float(np.log(100 / percent + 1e-4)))

    def searched(known: DataFrame, most: int | None = None) -> DataFrame:
        """Possible pairs between components in larger trees; with ``most``, only so many of the best for each text of a tree.

        Texts are searched in bands of size, as only neighbouring bands can link.
        """
        def search(table: pa.Table) -> pa.Table:
            home = pa.compute.equal(table["home"], table["band"]).to_numpy()
            classes, sizes = table["class"].to_numpy(), table["n"].to_numpy()
            points = unpack_points(table["point"].to_pylist())
            sketches = Sketches(table["sketch"].to_pylist())
            best = np.full((len(classes), most or 0), -1.0), np.zeros((len(classes), most or 0), np.int64)
            found = [np.zeros((0, 2), np.int64)]
            for x, y in tree_join(points, sizes, table["component"].to_numpy(), percent):
                some = home[x] | home[y]
                x, y = x[some], y[some]
                some = sketches.differ(x, y) <= _most_apart(sizes[x], sizes[y], percent)
                x, y = x[some], y[some]
                if most:
                    promise = np.minimum(points[x], points[y]).sum(axis=1, dtype=np.int64) / (sizes[x] + sizes[y])
                    keep_best(best, x, y, promise)
                    keep_best(best, y, x, promise)
                else:
                    found.append(np.stack([classes[x], classes[y]], axis=1))
            if most:
                x, at = np.nonzero(best[0] >= 0)
                found.append(np.stack([classes[x], classes[best[1][x, at]]], axis=1))
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

        placed = trees.where("tree is not null").select("tree", F.col("b").alias("class")).distinct().join(
            known.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
        parted = placed.groupBy("tree").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("tree")
        open_trees = placed.join(parted, "tree", "left_semi").join(points, "class").withColumn("home", band)
        banded = open_trees.withColumn("band", F.explode(F.array("home", F.col("home") + 1)))
        return banded.select("tree", "band", "home", "class", "n", "component", "point", "sketch").groupBy("tree", "band").applyInArrow(search, "a long, b long")

    tried = verified(possible(trees.where("tried and a <> b")))
    first = materialize(connected_components(tried), "known")
    promising = verified(searched(first, PROMISING))
    links = tried.unionByName(promising)
    known = materialize(connected_components(links), "known")
    component = lambda x: known.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}"))
    apart = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    rest = possible(trees.where("not tried").select("a", "b").distinct().join(component("a"), "a", "left").join(component("b"), "b", "left").where(apart))
    more = verified(rest.unionByName(searched(known)))
    joined = materialize(connected_components(links.unionByName(more)), "joined")
    for copy in (tried, first, promising, more, known, trees, points, *decided):
        discard(copy)

    named = rows.select("doc_id", "n", "class").join(joined.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "class")))
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-duplicate texts that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
