"""Near-duplicate texts found by minhashes in tensored bands, and confirmed on full shingle sets.

Texts with similar sets of word shingles often agree on a minhash, the smallest
hash of the set. A band is a few minhashes side by side; texts that agree on one
are candidates. Here two small collections of half bands are computed, and every
pair of halves, one from each collection, is the key of a table. Ten halves each
give a hundred tables from sixty minhashes, where separate bands would take six
hundred. Most texts are like no other and share few halves or none, so only pairs
of halves that other texts have too become keys.

Equal sets count once. In each table the texts that share a key are first tried
against one of them, not against each other. What these links join needs no
further search, so the hot groups of near copies are settled at once. The few
texts that stay apart from the largest part of their group are then compared with
the whole group through parity sketches, which give a lower bound of how many
shingles two sets don't share. Pairs that pass are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.components import connected_components
from sheetlake.session import discard, materialize

from .sequences import LOWER, find_words, hash_runs, hash_words, mix, sketch_of, sketches_differ, text_bytes

SHINGLE = 3
#: Half bands in each of the two collections, and minhashes in each half. Texts with a
#: similarity of 0.85 share no table with a chance of 0.00015.
HALVES, WIDTH = 10, 3
#: Orders that choose the text which the others of a group are tried against.
ORDERS = 4
BATCH_ROWS = 512
#: Texts of a group, and of its strays, that one task compares.
PART, STRAYS = 8192, 1024

#: Slots of the filter that tells which texts a join needs, 64 in a row of its table.
SLOTS = 1 << 25

#: The row whose text stands for a set: one with an id, if there is any.
OWNER = "struct(doc_id is null as nameless, doc_id, mark)"

SEEDS = mix(np.arange(1, 2 * HALVES * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where those of each text begin; a text of fewer words is one shingle."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    runs = hash_runs(words, SHINGLE)
    sizes = np.diff(bounds)
    parts = [runs[a:b - SHINGLE + 1] if b - a >= SHINGLE else mix(hash_runs(words[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0]
             for a, b in zip(bounds, bounds[1:])]
    found = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    return np.concatenate([runs[:0], *parts]), np.append(0, np.cumsum(found))


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, bounds = shingle_hashes(column)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def half_bands(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both collections of half bands, a row for each text; texts have at least one shingle."""
    least = np.array([np.minimum.reduceat(hashes * seed, bounds[:-1]) for seed in SEEDS]).reshape(2 * HALVES, WIDTH, -1)
    half = np.zeros((2 * HALVES, len(bounds) - 1), np.uint64)
    for place in range(WIDTH):
        half = mix(half + least[:, place])
    return half.T


def set_class(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles sets of these sizes may hold alone, in all, at the least similarity."""
    return (100 - percent) * (a + b) // (100 + percent)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), BATCH_ROWS):
            batch = whole.slice(at, BATCH_ROWS)
            hashes, bounds = shingle_hashes(batch.column("text"))
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
            full = np.flatnonzero(np.diff(bounds))
            halves = np.zeros((len(sets), 2 * HALVES), np.uint64)
            if len(full):
                halves[full] = half_bands(hashes, np.append(bounds[:-1][full], bounds[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_class(s) for s in sets], pa.int64()),
                 pa.array([h.tobytes() for h in halves], pa.binary()), pa.array([sketch_of(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "mark", "n", "class", "halves", "sketch"])


def _tensor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of texts in all tables: each shared half of one collection with each of the other."""
    table = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(HALVES, HALVES)
    for whole in batches:
        for at in range(0, len(whole), BATCH_ROWS):
            batch = whole.slice(at, BATCH_ROWS)
            halves = np.frombuffer(b"".join(batch.column("halves").to_pylist()), np.uint64).reshape(-1, 2, HALVES)
            keys = mix(halves[:, 0, :, None] + mix(halves[:, 1, None, :] + table))
            shared = (batch.column("shared").to_numpy()[:, None] >> np.arange(2 * HALVES) & 1).astype(bool).reshape(-1, 2, HALVES)
            both = shared[:, 0, :, None] & shared[:, 1, None, :]
            yield pa.RecordBatch.from_arrays([pa.array(keys[both].view(np.int64)), pa.array(np.repeat(batch.column("class").to_numpy(), both.sum(axis=(1, 2))))],
                                             names=["key", "class"])


def _within_sketch(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that sizes and sketches allow to link."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
        apart = sketches_differ(x, y)
        fits = apart <= most_apart(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
        yield batch.select(["a", "b"]).filter(pa.array(fits))


def _confirm(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), BATCH_ROWS):
            batch = whole.slice(at, BATCH_ROWS)
            linked = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _comparing(percent: int, most: int | None):
    """Pairs of a stray and another component's text that may link; with ``most``, only so many of the best for each stray."""
    def compare(table: pa.Table) -> pa.Table:
        classes, n, component = (table[c].to_numpy() for c in ("class", "n", "component"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
        found = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(table["asks"].to_numpy()):
            apart = sketches_differ(sketches, sketches[i])
            good = np.flatnonzero((apart <= most_apart(n, n[i], percent)) & (component != component[i]))
            if most and len(good) > most:
                good = good[np.argsort(apart[good] / (n[good] + n[i]), kind="stable")[:most]]
            found.append(np.stack([np.full(len(good), classes[i]), classes[good]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})
    return compare


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept`` for every row.

    Texts link when their sets of three-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths. Only A-Z are lower-cased; words are runs of
    anything but ASCII white space. Empty texts, null ones and those without words
    have no shingles and no links. A row without an id never names a component,
    but belongs to that of equal texts; its own is null if it has none. ``kept``
    marks the rows whose id names their component, all of them if rows repeat.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    rows = materialize(texts.mapInArrow(_describe, "doc_id long, mark long, n long, class long, halves binary, sketch binary"), "minhashes")
    classes = materialize(rows.where("n > 0").groupBy("class").agg(
        F.min(F.expr(OWNER)).alias("owner"), F.first("n").alias("n"), F.first("halves").alias("halves"), F.first("sketch").alias("sketch")), "classes")
    keys = classes.select("class", "halves").join(_shared_halves(classes), "class").mapInArrow(_tensor, "key long, class long")
    place = F.xxhash64("class", F.pmod("key", F.lit(ORDERS)))
    groups = keys.groupBy("key").agg(F.count("*").alias("size"), F.min_by("class", place).alias("centre")).where("size > 1")
    members = materialize(keys.join(groups, "key"), "groups")

    known = classes.select("class", "n", "sketch")
    texts_of = _texts_of(texts, classes)
    tried = _linked(members.where("class <> centre").select(F.col("class").alias("a"), F.col("centre").alias("b")), known, texts_of, percent)
    links, found = tried, [tried]
    for most in (1, None):
        joined = materialize(connected_components(links), "joined")
        more = _linked(_strays(members, joined, known, percent, most), known, texts_of, percent)
        discard(joined)
        found.append(more)
        links = links.unionByName(more)
    joined = materialize(connected_components(links), "joined")
    for copy in (members, classes, *found):
        discard(copy)

    named = (rows.select("doc_id", "n", "class").join(joined.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "class"))))
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(least, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _shared_halves(classes: DataFrame) -> DataFrame:
    """``shared``, a bit for each half band that another class has in the same place, of classes that have any."""
    halves = classes.select("class", "halves", F.explode(F.sequence(F.lit(0), F.lit(2 * HALVES - 1))).alias("place")).select(
        "class", "place", F.expr("xxhash64(place, substring(halves, 8 * place + 1, 8))").alias("half"))
    several = halves.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
    return halves.join(several, "half", "left_semi").groupBy("class").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("shared"))


def _may_match(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key ``others`` lack, which a join would shuffle for nothing.

    A Bloom filter of one hash: each key of ``others`` fills a slot. Its table is sent to all
    tasks and has ``SLOTS / 64`` rows at most; the fuller it is, the more rows pass.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    filled = others.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    return (rows.withColumn("slot", slot).withColumn("word", F.expr("slot div 64")).join(F.broadcast(filled), "word")
            .where(F.getbit("bits", F.expr("cast(slot % 64 as int)")) == 1).select(*rows.columns))


def _texts_of(texts: DataFrame, classes: DataFrame):
    """A function that gives one text for each class of a table of pairs."""
    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        owners = classes.select("class", "owner").join(wanted, "class")
        return _may_match(texts.withColumn("owner", F.expr(OWNER)), owners, "owner").join(owners, "owner").select("class", "text").dropDuplicates(["class"])
    return texts_of


def _linked(pairs: DataFrame, known: DataFrame, texts_of, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda df, x: df.select(*[F.col(c).alias(x if c == "class" else f"{c}_{x}") for c in df.columns])
    allowed = materialize(pairs.join(side(known, "a"), "a").join(side(known, "b"), "b").mapInArrow(partial(_within_sketch, percent), "a long, b long"), "pairs")
    texts = texts_of(allowed)
    both = allowed.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    links = materialize(both.mapInArrow(partial(_confirm, percent), "a long, b long").distinct(), "links")
    discard(allowed)
    return links


def _parts(size: Column, most: int) -> Column:
    return F.ceil(size / F.lit(most)).cast("int")


def _strays(members: DataFrame, joined: DataFrame, known: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs that may link different components of a group.

    Only strays ask: the texts of a group outside its largest component. Large
    groups are dealt in parts, so that a task holds a bounded number of each side.
    """
    placed = (members.where("size > 2").select("key", "class").join(joined.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    parted = placed.groupBy("key", "component").agg(F.count("*").alias("own"), F.bit_xor(F.xxhash64("class")).alias("mark")).groupBy("key").agg(
        F.count("*").alias("components"), F.sum("own").alias("size"), F.max("own").alias("largest"), F.max_by("component", F.struct("own", "component")).alias("main"),
        F.bit_xor("mark").alias("mark")).where("components > 1")
    once = parted.groupBy("mark", "size").agg(F.min_by(F.struct("key", "main", "largest"), "key").alias("g")).select("g.*", "size")
    rows = placed.join(once, "key").join(known, "class").withColumn("stray", F.col("component") != F.col("main"))
    strays, parts = _parts(F.col("size") - F.col("largest"), STRAYS), _parts(F.col("size"), PART)
    deal = lambda count: F.pmod(F.xxhash64("class"), count).cast("int")
    columns = ["key", "class", "n", "component", "sketch"]
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    told = rows.select(*columns, F.lit(False).alias("asks"), deal(parts).alias("part"), every(strays).alias("block"))
    asking = rows.where("stray").select(*columns, F.lit(True).alias("asks"), deal(strays).alias("block"), every(parts).alias("part"))
    return told.unionByName(asking).groupBy("key", "part", "block").applyInArrow(_comparing(percent, most), "a long, b long")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
