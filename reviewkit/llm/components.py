"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it has larger ones."""
    nodes = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    held = nodes.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not held.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each node of an edge list the smallest node it can reach.

    Alternates two steps until only stars are left: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    Each step keeps components intact and pulls them towards stars, in a
    number of rounds that grows with the logarithm of the longest path.
    Minima combine before the shuffle; the joins can be split on a hot node.

    Returns ``node`` and ``root`` for every node that has an edge to another
    one. Null ends and self-links are ignored; an empty list gives no rows.
    """
    links = stage(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi")
        links = stage(small.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                      .unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "links")
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
