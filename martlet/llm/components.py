"""Connected components of a graph too large for one machine.

Each round points every node at the smallest node it can see, first for its
larger neighbours and then for its smaller ones, which halves the longest
path about every round.  Rounds are stored tables; nothing but a checksum of
the edges reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    return (
        both.join(_smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them; edges have u > v."""
    smallest = _smallest_neighbour(edges)
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds pairs of nodes (any order, repeats allowed; a pair with a
    null is no link).  Returns ``node`` and ``root``, the smallest node of its
    component, one row per node.
    """
    pair = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(pair.where("u <> v").distinct(), "components")
    before, now = None, _checksum(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, now = now, _checksum(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
