"""Connected components of any number of links, without a limit on their size or length.

Each round points every node's larger neighbours at its smallest one, then all
smaller neighbours too (large-star and small-star). Long chains halve, so the
number of rounds grows with the logarithm of the longest one. Nothing is
gathered by node: the smallest neighbour is an aggregate, joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import discard, materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    ``links`` may hold a pair in any direction and more than once; links of a
    node to itself and to null are ignored.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    pairs = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    now, before = materialize(pairs.distinct(), "components"), None
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    mark = state(now)
    while mark != before:
        done = materialize(_star(_star(now, True), False), "components")
        discard(now)
        now, before, mark = done, mark, state(done)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
