"""Toxicity scores from gradient-boosted trees over dense features, calibrated isotonically.

The lexicon is learned: words and word beginnings that stand in toxic texts far
more often than in others. Every text then becomes a few densities (lexicon
hits, hits near a word of address, capitals, punctuation, words with signs
inside them), on which small trees are boosted. One third of the training rows
makes the lexicon, one the trees and one the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sequences import LOWER, find_words, hash_words, text_bytes

#: At most this many labelled rows train the model, chosen by the hash of their ids.
TRAINING_ROWS = 30_000
LEXICON_SIZE = 1000
BEGINNINGS = (4, 5, 6, 8)
NEAR = 5
BATCH_ROWS = 512

#: Words of address in English, German, French and Spanish.
ADDRESS = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tus usted ustedes vosotros"

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
SIGN = np.zeros(256, bool)
SIGN[33:127] = ~LETTER[33:127]
SIGN[[39, 44, 45, 46]] = False


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, and a hash for each word and each of its beginnings (one row a kind; 0 for none)."""
    low = LOWER[data]
    starts, ends, bounds = find_words(low, offsets, LETTER)
    kinds = [hash_words(low, starts, ends)]
    for n in BEGINNINGS:
        part = hash_words(low, starts, np.minimum(starts + n, ends)) ^ np.uint64(n)
        kinds.append(np.where(ends - starts > n, part, np.uint64(0)))
    return bounds, np.stack(kinds), starts


ADDRESS_HASHES = np.sort(_terms(*text_bytes(pa.array([ADDRESS])))[1][0])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each term."""
    for whole in batches:
        for at in range(0, len(whole), BATCH_ROWS):
            batch = whole.slice(at, BATCH_ROWS)
            bounds, kinds, _ = _terms(*text_bytes(batch.column("text")))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            found = [np.unique(kinds[:, a:b]) for a, b in zip(bounds, bounds[1:])]
            terms, inverse = np.unique(np.concatenate(found), return_inverse=True)
            label = np.repeat(toxic, [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(inverse, label == 1, len(terms)).astype(np.int64)),
                                              pa.array(np.bincount(inverse, label != 1, len(terms)).astype(np.int64))], names=["term", "toxic", "other"])


def features(data: np.ndarray, offsets: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of dense features a text."""
    bounds, kinds, starts = _terms(data, offsets)
    terms, weights = lexicon
    weight = np.zeros(kinds.shape[1])
    if len(terms):
        for kind in kinds:
            at = np.minimum(np.searchsorted(terms, kind), len(terms) - 1)
            weight = np.maximum(weight, np.where(terms[at] == kind, weights[at], 0))
    hit = weight > 0
    address = np.isin(kinds[0], ADDRESS_HASHES)
    near = np.append(0, np.cumsum(address))
    place = np.arange(len(hit))
    text = np.searchsorted(bounds, place, side="right") - 1
    close = near[np.minimum(place + NEAR + 1, bounds[1:][text])] > near[np.maximum(place - NEAR, bounds[:-1][text])]
    total = lambda x, edges: np.diff(np.append(0, np.cumsum(x, dtype=np.float64))[edges])
    inner = np.zeros(len(data), bool)
    inner[1:-1] = SIGN[data[1:-1]] & LETTER[data[:-2]] & LETTER[data[2:]]
    words, size = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(offsets), 1)
    letters = np.maximum(total(LETTER[data], offsets), 1)
    hits = total(hit, bounds)
    return np.stack([hits / words, np.log1p(hits), total(weight, bounds) / np.sqrt(words), total(hit & close, bounds) / words,
                     total(CAPITAL[data], offsets) / letters, total(SIGN[data], offsets) / size, total(inner, offsets) / words,
                     np.log1p(words), letters / words], axis=1)


class BoostedTrees:
    """Logistic boosting of small trees over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32, least: float = 3.0):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned, self.rate, self.depth = self._bin(x), rate, depth
        share = (y.sum() + 1) / (len(y) + 2)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        margin = np.full(len(y), self.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(depth):
                n = 1 << level
                best = np.zeros((n, 3))  # gain, feature, bin
                for f, edge in enumerate(self.edges):
                    k = len(edge) + 1
                    key = node * k + binned[:, f]
                    g = np.cumsum(np.bincount(key, slope, n * k).reshape(n, k), axis=1)
                    h = np.cumsum(np.bincount(key, curve, n * k).reshape(n, k), axis=1)
                    gl, hl, g, h = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                    gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
                    gain[(hl < least) | (h - hl < least)] = 0
                    if k > 1:
                        at = gain.argmax(axis=1)
                        top = gain[np.arange(n), at]
                        better = top > best[:, 0]
                        best[better] = np.stack([top, np.full(n, f), at], axis=1)[better]
                feature, cut = best[:, 1].astype(np.int64), np.where(best[:, 0] > 0, best[:, 2], 1 << 30).astype(np.int64)
                splits.append((feature, cut))
                node = 2 * node + (binned[np.arange(len(y)), feature[node]] > cut[node])
            leaves = np.bincount(node, slope, 1 << depth) / (np.bincount(node, curve, 1 << depth) + 1)
            self.trees.append((splits, leaves))
            margin += rate * leaves[node]

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned, out, rows = self._bin(x), np.full(len(x), self.base), np.arange(len(x))
        for splits, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = 2 * node + (binned[rows, feature[node]] > cut[node])
            out += self.rate * leaves[node]
        return out


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve that fits labels by score best, for interpolation."""
    blocks: list[list[float]] = []  # sum of labels, count, sum of scores
    for s, label in sorted(zip(score.tolist(), y.tolist())):
        blocks.append([label, 1, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks)
    # half a toxic and half another text in every block keep small ones from certainty
    return total[:, 2] / total[:, 1], np.maximum.accumulate((total[:, 0] + 0.1) / (total[:, 1] + 0.2))


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, lexicon: tuple[np.ndarray, np.ndarray], x: np.ndarray, y: np.ndarray, calibration: np.ndarray):
        self.lexicon, self.trees = lexicon, BoostedTrees(x[~calibration], y[~calibration])
        self.curve = isotonic(self.trees.margin(x[calibration]), y[calibration])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.trees.margin(x), *self.curve), 0, 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Train on at most ``rows`` rows of ``labels`` (doc_id, toxic); None if too few have both a label and a text."""
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3))
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("part", part))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # its size is that of the row bound
    counts = (known.where("part = 0").select("text", "toxic").mapInArrow(count_terms, "term long, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    sums = known.where("part = 0").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5)) - F.lit(float(np.log(((sums[0] or 0) + 1) / ((sums[1] or 0) + 1))))
    terms = (counts.where("term <> 0 and toxic >= 4").withColumn("odds", odds).where("odds > 1.5")
             .orderBy(F.col("odds") * F.sqrt("toxic"), "term", ascending=[False, True]).limit(LEXICON_SIZE).select("term", "odds").toPandas())
    hashes = terms["term"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(hashes)
    lexicon = hashes[order], terms["odds"].to_numpy(float)[order]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                own = batch.slice(at, BATCH_ROWS)
                x = features(*text_bytes(own.column("text")), lexicon)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("toxic"), own.column("part"), pa.array(list(x), pa.list_(pa.float64()))],
                                                 names=["doc_id", "toxic", "part", "x"])

    rest = known.where("part <> 0").select("doc_id", "text", "toxic", "part")
    table = rest.mapInArrow(measure, "doc_id long, toxic int, part long, x array<double>").toPandas().sort_values("doc_id", kind="stable")
    calibration = table["part"].to_numpy() == 2
    if calibration.sum() < 2 or (~calibration).sum() < 2:
        return None
    return ToxicityModel(lexicon, np.stack(table["x"].to_numpy()), (table["toxic"].to_numpy() == 1).astype(float), calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, in place of any column of that name.

    Only the text counts; a null one is scored as empty. Without a model every
    score is 0.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                scores = np.zeros(len(batch)) if model is None else model.score(features(*text_bytes(batch.column(text_col)), model.lexicon))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, toxicity double")


def held_out() -> Column:
    """Rows kept from training: CRC-32 of the id's digits leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


REJECT_FROM = 0.3


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out rows' labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"))
