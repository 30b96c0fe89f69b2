"""Pseudo-likelihood of texts under a small network that sees both sides of every word.

Each word is masked in turn and predicted from two words on either side. What is
known of words grows with the corpus: every distinct word has its count in a table,
and the classes that the network predicts grow with the vocabulary (4 times its
power of 0.4, so that the work for a word hardly grows). Frequent words are classes of their own; the others share the rest, and
their counts say how likely each is within its class.

Texts train in blocks of bounded size, chosen by their content, and the networks of
all blocks are averaged by their number of words, so a score doesn't depend on how
the input is partitioned. Only tables of the classes' size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import materialize

from .columns import unused_name
from .sequences import LOWER, find_words, hash_words, text_bytes

HIDDEN = 16
PLACES = (-2, -1, 1, 2)
BLOCK_BYTES = 1 << 24
BATCH_ROWS = 256
STEP_WORDS, STEP_GROUP = 2048, 256  #: Words a training step: at least so many, and so many for each group of classes.
COUNT_WORDS = 1 << 21
RATE = 0.05


def word_ids(column) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit id of every word, A-Z in lower case, and each text's first word (one more than texts)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets)
    return hash_words(data, starts, ends).view(np.int64), bounds


def contexts(classes: np.ndarray, bounds: np.ndarray, outside: int) -> np.ndarray:
    """Classes around every word; places beyond its text are the class ``outside``."""
    place, out = np.arange(len(classes)), np.full((len(classes), len(PLACES)), outside, np.int64)
    first, last = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
    for i, shift in enumerate(PLACES):
        at = place + shift
        inside = (at >= first) & (at < last)
        out[inside, i] = classes[at[inside]]
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    """Odds from logits, in place; a column for each word."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


@dataclass
class Classes:
    """``side`` groups of ``side`` classes: one for each word of ``own`` (sorted ids), the rest shared by the other words."""

    side: int
    own: np.ndarray
    own_class: np.ndarray

    @property
    def shared(self) -> int:
        return self.side ** 2 - len(self.own)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of every word, and whether it shares it."""
        if not len(self.own):
            return words % self.shared, np.ones(len(words), bool)
        place = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        rare = self.own[place] != words
        return np.where(rare, len(self.own) + words % self.shared, self.own_class[place]), rare


class Network:
    """The neighbours' classes through one hidden layer to the group of a word's class, then to the class within the group."""

    def __init__(self, side: int, weights: np.ndarray):
        self.side, self.weights = side, weights.astype(np.float32)
        shapes = self.shapes(side)
        edges = np.cumsum([0, *map(np.prod, shapes)])
        self.parts = [self.weights[a:b].reshape(s) for a, b, s in zip(edges, edges[1:], shapes)]

    @staticmethod
    def shapes(side: int) -> list[tuple[int, ...]]:
        return [(side * side + 1, HIDDEN), (len(PLACES), HIDDEN), (HIDDEN, side), (side,), (side, HIDDEN, side), (side, side)]

    @classmethod
    def fresh(cls, shares: np.ndarray) -> "Network":
        """Small random weights; the biases give every class its share of all words."""
        side = len(shares)
        network = cls(side, np.random.default_rng(11).normal(0, 0.1, sum(map(np.prod, cls.shapes(side)))))
        _, places, _, top_bias, _, bias = network.parts
        places += 1
        top_bias[:] = np.log(shares.sum(axis=1))
        bias[:] = np.log(shares / shares.sum(axis=1, keepdims=True))
        return network

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = self.parts[0].take(around.ravel(), axis=0).reshape(*around.shape, HIDDEN)
        return near, np.tanh(np.einsum("nph,ph->nh", near, self.parts[1]))

    def by_group(self, target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order that brings the words of each group together, and where each group then stands."""
        group = target // self.side
        edges = np.append(0, np.cumsum(np.bincount(group, minlength=self.side)))
        return np.argsort(group.astype(np.uint16), kind="stable"), [(int(g), slice(edges[g], edges[g + 1])) for g in np.flatnonzero(np.diff(edges))]

    def log_odds(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log-probability of every target class between its neighbours."""
        _, _, top, top_bias, within, bias = self.parts
        order, groups = self.by_group(target)
        target, hidden, column = target[order], self.hidden(around[order])[1].T.copy(), np.arange(len(target))

        def pick(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
            logits -= logits.max(axis=0)
            return logits[own, column[:len(own)]] - np.log(np.exp(logits).sum(axis=0))

        odds = pick(top.T @ hidden + top_bias[:, None], target // self.side)
        for g, own in groups:
            odds[own] += pick(within[g].T @ hidden[:, own] + bias[g][:, None], target[own] % self.side)
        out = np.empty(len(target))
        out[order] = odds
        return out

    def learn(self, around: np.ndarray, target: np.ndarray, squares: list[np.ndarray]) -> None:
        """One step down the mean loss, scaled by past slopes."""
        inputs, places, top, top_bias, within, bias = self.parts
        order, groups = self.by_group(target)
        around, target, column = around[order], target[order], np.arange(len(target))

        def move(part: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
            slope = slope / len(target)
            square += slope ** 2
            part -= RATE * slope / np.sqrt(square + 1e-8)

        near, hidden = self.hidden(around)
        turned = hidden.T.copy()
        slope = softmax(top.T @ turned + top_bias[:, None])
        slope[target // self.side, column] -= 1
        back = top @ slope
        move(top, squares[2], turned @ slope.T)
        move(top_bias, squares[3], slope.sum(axis=1))
        to_within, to_bias = np.zeros_like(within), np.zeros_like(bias)
        for g, own in groups:
            slope = softmax(within[g].T @ turned[:, own] + bias[g][:, None])
            slope[target[own] % self.side, column[:own.stop - own.start]] -= 1
            back[:, own] += within[g] @ slope
            to_within[g], to_bias[g] = turned[:, own] @ slope.T, slope.sum(axis=1)
        move(within, squares[4], to_within)
        move(bias, squares[5], to_bias)
        back *= 1 - turned ** 2
        to_places = np.einsum("nph,nh->ph", near, back.T.copy())
        to_inputs, back = np.zeros((HIDDEN, len(inputs))), back.astype(float)
        for own, weights in zip(around.T.copy(), places):
            for k in range(HIDDEN):
                to_inputs[k] += np.bincount(own, back[k], len(inputs)) * weights[k]
        move(places, squares[1], to_places)
        move(inputs, squares[0], to_inputs.T)


@dataclass
class LanguageModel:
    """The table ``words`` with the count ``n`` of each, their classes, the log of all counts in every shared class, and the network."""

    words: DataFrame
    classes: Classes
    shared_logs: np.ndarray
    network: Network


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its id) and ``n``, how often it occurs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

        held = [np.zeros(0, np.int64)]
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                held.append(word_ids(whole.column(0).slice(at, BATCH_ROWS))[0])
                if sum(map(len, held)) > COUNT_WORDS:
                    yield counted(held)
                    held = [np.zeros(0, np.int64)]
        yield counted(held)

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_blocks(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with a number, called ``name``: blocks of about 16 MB of text, chosen by what a row holds."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    keys = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return docs.withColumn(name, F.pmod(F.xxhash64(*keys), F.lit(1 + size // BLOCK_BYTES)))


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count and train over every text of ``docs``; null and empty texts add nothing."""
    counts = materialize(count_words(docs.select(F.col(text_col).alias("text"))), "word-counts")
    side = max(2, round(2 * counts.count() ** 0.2))
    frequent = counts.orderBy(F.desc("n"), "word").limit(side * side * 3 // 4).toPandas()
    words, n = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(float)
    order = np.argsort(words)
    classes = Classes(side, words[order], order)

    shared, total, kinds = classes.shared, np.zeros(classes.shared), np.zeros(classes.shared)
    for r in counts.groupBy(F.pmod("word", F.lit(shared)).alias("class")).agg(F.sum("n").alias("n"), F.count("n").alias("kinds")).collect():
        total[r["class"]], kinds[r["class"]] = r["n"], r["kinds"]
    total -= np.bincount(words % shared, n, shared)
    kinds -= np.bincount(words % shared, minlength=shared)
    smooth = total + (kinds + 1) / 2  # every word counts half a time more, and so does one that the corpus lacks
    shares = np.append(n, smooth).reshape(side, side)
    fresh = Network.fresh(shares / shares.sum())

    def train(table: pa.Table) -> pa.Table:
        network = Network(side, fresh.weights.copy())
        step = max(STEP_WORDS, STEP_GROUP * side)
        squares, seen = [np.zeros(s, np.float32) for s in Network.shapes(side)], 0
        texts = table["text"].take(pc.sort_indices(table["text"]))
        random = np.random.default_rng(len(texts))
        texts = texts.take(pa.array(random.permutation(len(texts))))
        for at in range(0, len(texts), BATCH_ROWS):
            ids, bounds = word_ids(texts.slice(at, BATCH_ROWS))
            target, _ = classes.of(ids)
            around, mixed = contexts(target, bounds, side * side), random.permutation(len(ids))
            for a in range(0, len(ids), step):
                own = mixed[a:a + step]
                network.learn(around[own], target[own], squares)
            seen += len(ids)
        return pa.table({"place": pa.array(np.arange(len(network.weights))), "weight": pa.array(network.weights.astype(float) * seen),
                         "seen": pa.array(np.full(len(network.weights), seen))})

    block = unused_name(docs, "__block")
    texts = in_blocks(docs, text_col, block).select(F.col(block).alias("block"), F.col(text_col).alias("text")).where("text is not null")
    trained = texts.groupBy("block").applyInArrow(train, "place long, weight double, seen long")
    mean = trained.groupBy("place").agg((F.sum("weight") / F.nullif(F.sum("seen"), F.lit(0))).alias("weight")).dropna().toPandas().sort_values("place")
    network = Network(side, mean["weight"].to_numpy()) if len(mean) else fresh

    return LanguageModel(counts, classes, np.log(smooth), network)


def score_likelihood(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_likelihood`` (summed over the words), ``n_words`` and ``per_word``, replacing such columns.

    A text without words, null ones included, has likelihood 0 and a null ``per_word``.
    Words that share a class are looked up once for every block of texts.
    """
    new = ["log_likelihood", "n_words"]
    docs = docs.drop(*new, "per_word")
    block = unused_name(docs, "__block")
    classes, network, shared_logs = model.classes, model.network, model.shared_logs

    def ask(texts: pa.Table) -> pa.Table:
        asked = np.zeros(0, np.int64)
        for at in range(0, len(texts), 16 * BATCH_ROWS):
            ids, _ = word_ids(texts[text_col].slice(at, 16 * BATCH_ROWS))
            asked = np.union1d(asked, ids[classes.of(ids)[1]])
        return pa.table({"asked_by": pa.array(np.full(len(asked), texts[block][0].as_py())), "word": pa.array(asked)})

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["word"].to_numpy())
        words, n = np.append(known["word"].to_numpy()[order], 0), np.append(known["n"].to_numpy()[order], 0)
        logs, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), BATCH_ROWS):
            ids, bounds = word_ids(texts[text_col].slice(at, BATCH_ROWS))
            target, rare = classes.of(ids)
            around, odds = contexts(target, bounds, classes.side ** 2), np.zeros(len(ids))
            place = np.searchsorted(words[:-1], ids[rare])
            odds[rare] = np.log(np.where(words[place] == ids[rare], n[place], 0) + 0.5) - shared_logs[ids[rare] % classes.shared]
            for a in range(0, len(ids), 8 * STEP_WORDS):
                own = slice(a, a + 8 * STEP_WORDS)
                odds[own] += network.log_odds(around[own], target[own])
            logs.append(np.diff(np.append(0, np.cumsum(odds))[bounds]))
            sizes.append(np.diff(bounds))
        return texts.drop_columns([block]).append_column(new[0], pa.array(np.concatenate(logs))).append_column(new[1], pa.array(np.concatenate(sizes)))

    blocks = in_blocks(docs, text_col, block)
    asked = blocks.groupBy(block).applyInArrow(ask, "asked_by long, word long").join(model.words, "word")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scored = blocks.groupBy(block).cogroup(asked.groupBy("asked_by")).applyInArrow(score, f"{schema}, log_likelihood double, n_words long")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_likelihood(docs, fit_language_model(docs)).drop("text")
