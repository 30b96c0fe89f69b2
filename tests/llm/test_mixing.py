"""Mix targets against repeated resharing, and the balance of what a mix takes."""

from __future__ import annotations

import random
from collections import defaultdict

from sheetlake.llm.mixing import mix_copies, repeat_to_mix


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        open_ = [s for s in names if s not in full]
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 3.0 * sizes[s] for s in over}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None] + ["big"] * 12), rng.choice([0, 1, 7, 40, 900])) for i in range(9000)]
    rows += [(5, "tiny", 3), (5, "tiny", 3), (None, "tiny", 2)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    got = mix_copies(df).collect()
    assert sorted((r.id or -1, r.source or "", r.size) for r in got) == sorted((i or -1, s or "", n) for i, s, n in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    expected = plain_targets(dict(sizes))
    for source in sizes:
        assert abs(target[source] - expected[source]) < 1e-6 * (1 + expected[source])
        assert abs(taken[source] - target[source]) <= 1000, source
    again = mix_copies(df.repartition(7)).collect()
    key = lambda r: (r.id or -1, r.source or "", r.size, r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_documents_repeat_as_taken(spark):
    rows = [(1, "a b c", "x", 1, 0), (1, "a b c", "x", 1, 0), (2, None, "x", None, 0), (3, "w " * 50, None, 2, 0), (None, "q", "y", 3, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, all int")
    out = repeat_to_mix(df)
    assert out.columns == df.columns
    assert {r.text for r in out.collect()} <= {r[1] for r in rows}
    assert repeat_to_mix(df.limit(0)).count() == 0
