"""Near-duplicate components against all pairs of plain shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from sheetlake.llm import overlaps
from sheetlake.llm.overlaps import GROUPS, SKETCH, pack_point, similar_groups, tree_join, unpack_points
from sheetlake.llm.sequences import Sketches, sketch_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i]) for i in ids}


def random_rows(seed: int) -> list[tuple[int, str | None]]:
    """Texts invented for the test: chains of edits, a common passage, copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyz") + str(rng.randint(0, 30))
    common = [word() for _ in range(40)]
    rows, words = [], []
    for i in range(400):
        if not words or rng.random() < 0.15:
            words = [word() for _ in range(rng.choice([3, 20, 60, 150]))] + (common if rng.random() < 0.6 else [])
        else:
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
        text = " ".join(words)
        rows.append((i, text.upper() if rng.random() < 0.2 else text))
    return rows + [(900, ""), (901, None), (902, "one"), (903, "ONE"), (904, " "), (905, "É x"), (906, "é x")]


def test_components_equal_plain_groups(spark):
    rows = random_rows(4)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert got == plain_groups(rows)


def test_search_keeps_one_copy_of_the_sketches(spark, monkeypatch):
    """Shingles and sketches of every row are the largest copy on disk, and the search needs only those of distinct sets."""
    kept, during = {}, []
    materialize, discard = overlaps.materialize, overlaps.discard

    def keep(df, name):
        if name == "pairs":
            during.append(sum("sketch" in columns for columns in kept.values()))
        copy = materialize(df, name)
        kept[copy.materialized_at] = copy.columns
        return copy

    def drop(copy):
        kept.pop(copy.materialized_at, None)
        discard(copy)

    monkeypatch.setattr(overlaps, "materialize", keep)
    monkeypatch.setattr(overlaps, "discard", drop)
    similar_groups(spark.createDataFrame(random_rows(7)[:60], "doc_id long, text string"))
    assert during == [1, 1, 1]


def test_packed_points_keep_large_counts():
    points = np.zeros((3, GROUPS), np.uint32)
    points[0, 5], points[1, 6], points[2, 7] = 255, 256, 70_000
    packed = [pack_point(p) for p in points]
    assert [len(p) // GROUPS for p in packed] == [1, 2, 4]
    assert (unpack_points(packed) == points).all()


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "A b  c"), (None, "alone"), (2, "A B C")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_groups(df).collect())
    assert got == [(0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]
    assert similar_groups(df.limit(0)).count() == 0


def test_tree_join_finds_every_pair_that_the_bound_allows():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.integers(0, 6, (60, 128)), 5, axis=0)
    points = (points + (rng.random(points.shape) < 0.05)).astype(np.uint16)
    sizes, components = points.sum(axis=1).astype(np.int64), rng.integers(0, 200, len(points))
    got = {tuple(sorted(p)) for x, y in tree_join(points, sizes, components, 80) for p in zip(x.tolist(), y.tolist())}
    bound = np.minimum(points[:, None], points[None]).sum(axis=2)
    fits = 180 * bound >= 80 * (sizes[:, None] + sizes[None])
    assert got == {(i, j) for i, j in zip(*np.nonzero(fits)) if i < j and components[i] != components[j]}


def test_sketches_of_all_sizes_bound_the_difference():
    rng = np.random.default_rng(1)
    every = rng.integers(0, 1 << 63, 60000).astype(np.uint64)
    sets = [every[a:a + n] for n in (1, 900, 5000, 50000) for a in (0, n // 20, 9000)]
    sketches = Sketches([sketch_of(s, max(SKETCH, 1 << len(s).bit_length())).tobytes() for s in sets])
    x, y = np.triu_indices(len(sets))
    apart = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(x, y)])
    differ = sketches.differ(x, y)
    assert (differ <= apart).all() and (differ[apart < 1000] >= 0.4 * apart[apart < 1000]).all()
