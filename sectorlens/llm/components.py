"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.sources.store import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``component`` is the smallest node that links lead to.  Links may repeat, point
    either way or lead from a node to itself; null ends are dropped.  Alternating
    star contraction (Kiveris et al., 2014): each node's neighbours are tied to the
    smallest among them, first the larger neighbours, then the smaller, until every
    component is a star.  The number of rounds grows with the logarithm of the graph,
    no node's neighbours are ever gathered, and each round's links are written to the
    shared folder, so a lost executor repeats one round at most.
    """
    stars = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u is not null and v is not null and u > v").distinct(), "links")
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        stars = materialize(_tie_smaller(_tie_larger(stars)), "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
    return tuple(row)


def _tie_larger(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
