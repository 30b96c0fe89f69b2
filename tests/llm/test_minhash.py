"""Groups of near copies against all pairs of plain shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from sheetlake.llm import minhash
from sheetlake.llm.minhash import near_copies, shingle_sets
from sheetlake.llm.sequences import sketch_of, sketches_differ

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def random_rows(seed: int) -> list[tuple[int, str | None]]:
    """Texts invented for the test: chains of edits, copies of one text that are unlike each other, a common passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyz") + str(rng.randint(0, 60))
    common = [word() for _ in range(40)]
    rows, words = [], []
    for i in range(400):
        if not words or rng.random() < 0.15:
            words = [word() for _ in range(rng.choice([3, 20, 60, 150]))] + (common if rng.random() < 0.6 else [])
        else:
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)))
    source = [word() for _ in range(200)]
    for i in range(500, 750):
        words = list(source)
        for _ in range(rng.randint(2, 12)):
            words[rng.randrange(200)] = word()
        rows.append((i, " ".join(words)))
    return rows + [(900, ""), (901, None), (902, "one"), (903, "ONE"), (904, " "), (905, "É x"), (906, "é x"), (907, "a b " * 50000), (908, "a b " * 3)]


def test_groups_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART", 100)
    monkeypatch.setattr(minhash, "STRAYS", 20)
    rows = random_rows(4)
    df = spark.createDataFrame([(i, t, 1, True) for i, t in rows], "doc_id long, text string, n int, kept boolean").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(df).collect()}
    assert got == plain_groups(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "A b  c"), (None, "alone"), (2, "A B C"), (7, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_copies(df).collect())
    assert got == [(0, 0, True), (0, 2, False), (2, 2, True), (4, 2, False), (4, 2, False), (7, 7, True)]
    assert near_copies(df.limit(0)).count() == 0


def test_sketches_never_differ_more_than_their_sets():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.choice([3, 50, 4000]))) for _ in range(60)]
    sets = shingle_sets(pa.array(texts))
    sketches = [sketch_of(s) for s in sets]
    for x, a in zip(sets, sketches):
        for y, b in zip(sets, sketches):
            assert sketches_differ(a, b) <= len(np.setxor1d(x, y))


def test_halves_that_no_other_text_has_become_no_keys(spark):
    """Texts made up for the test: two near copies, and others that are like none."""
    rng = random.Random(6)
    words = [[str(rng.random()) for _ in range(80)] for _ in range(20)]
    rows = [(i, i, " ".join(w)) for i, w in enumerate(words)] + [(20, 20, " ".join(words[0][:-1]))]
    described = pa.Table.from_batches(minhash._describe([pa.record_batch(dict(zip(["doc_id", "mark", "text"], map(list, zip(*rows)))))]))
    classes = spark.createDataFrame([(r["class"], r["halves"]) for r in described.to_pylist()], "class long, halves binary")
    shared = {r["class"]: r.shared for r in minhash._shared_halves(classes).collect()}
    halves = np.frombuffer(b"".join(described["halves"].to_pylist()), np.uint64).reshape(21, -1)
    bits = sum(1 << int(i) for i in np.flatnonzero(halves[0] == halves[20]))
    assert bits and shared == {described["class"][i].as_py(): bits for i in (0, 20)}


def test_a_join_gets_all_rows_that_match_and_few_others(spark):
    rows = spark.range(10000).selectExpr("struct(if(id % 2 = 0, null, id) as id, id as mark) as key", "id")
    got = {r.id for r in minhash._may_match(rows, rows.where("id % 100 < 2"), "key").collect()}
    assert got >= {i for i in range(10000) if i % 100 < 2} and len(got) < 300
