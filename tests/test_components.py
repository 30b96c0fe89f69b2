"""Connected components against union-find, on chains, stars and random links."""

from __future__ import annotations

import random

from sheetlake.operators.components import connected_components


def plain_components(links: list[tuple]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5, x) for x in range(6, 60)]
    links += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)] + [(7, 7), (None, 3), (6, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == plain_components(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
