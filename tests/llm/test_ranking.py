"""Ranked search against scores worked out in plain Python."""

from __future__ import annotations

import gc
import math
import pickle
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest

from sheetlake.llm import ranking
from sheetlake.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    own = [(i, Counter(terms_of(t))) for i, t in docs]
    own = [(i, c, sum(c.values())) for i, c in own if c]
    documents, total = len(own), sum(n for _, _, n in own)
    df = Counter(t for _, c, _ in own for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c, n in own:
            m = 100 - 25 + (25 * n * documents) // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if t in c)
            scores.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def random_texts(seed: int) -> tuple[list[tuple], dict]:
    """Texts invented for the test: frequent and rare words, copies, passages that items share."""
    rng = random.Random(seed)
    word = lambda: "w" + str(int(rng.paretovariate(0.6))) + rng.choice(["", "É", "x"])
    docs = [(i, rng.choice([" ", "-", "_, "]).join(word() for _ in range(rng.choice([0, 1, 5, 40, 40, 300])))) for i in range(3000)]
    docs += [(5000 + i, docs[i % 40][1].upper()) for i in range(200)] + [(9000, None), (9001, "-- ?"), (9002, "w1 w2 " * 40000)]
    items = {i: " ".join(word() for _ in range(rng.randint(1, 40))) for i in range(60)} | {70: docs[3][1], 71: "neverseen", 72: "", 73: "w1 w1 W1"}
    return docs, items


@pytest.mark.parametrize("cells, item_bytes", [(ranking.CELLS, ranking.ITEM_BYTES), (1 << 17, 2000)])
def test_ranks_equal_plain_scores(spark, monkeypatch, cells, item_bytes):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "ITEM_BYTES", item_bytes)
    docs, items = random_texts(1)
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, doc_id string")
    assert sorted(tuple(r) for r in rank_documents(df, asked, 20).collect()) == plain_ranks(docs, items, 20)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "a b"), (3, "c"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b"), ("x", "b"), ("y", None), (None, "c"), ("z", "a"), ("z", "c")], "item_id string, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert got[:5] == [(None, 1, 3), ("x", 1, 1), ("x", 2, 2), ("x", 3, 2), ("x", 4, None)]
    assert got[5:] == [("z", 1, 3), ("z", 2, 1), ("z", 3, 2), ("z", 4, 2), ("z", 5, None)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_items_sent_to_tasks_take_room_for_their_own_terms_only():
    """4,000 items over 8,000 terms would be 32 million coordinates."""
    rng = np.random.default_rng(5)
    terms = [np.sort(rng.choice(8000, 30, replace=False)).astype(np.int32) for _ in range(4000)]
    counts = [np.ones(30, np.int32)] * 4000
    groups = ranking.item_groups(terms, counts, rng.integers(1, 9000, 8000))
    assert len(pickle.dumps(groups)) < 8 << 20
    assert sorted(i for group in groups for i in group.number) == list(range(4000))
    assert max(group.items().weights.size for group in groups) <= ranking.CELLS // 4


def test_searched_documents_are_freed_without_garbage_collection():
    items = ranking.item_groups([np.array([0, 1])], [np.array([1, 1])], np.array([3, 5]))[0].items()
    values, best = np.arange(200.0).reshape(100, 2), ranking.Best(1, 2)
    kept = weakref.ref(values)
    gc.disable()
    try:
        ranking.Tree(values, np.arange(100), np.ones(100, bool)).search(items, best)
        del values
        assert kept() is None
    finally:
        gc.enable()
    assert best.docs.tolist() == [[99, 98]]
