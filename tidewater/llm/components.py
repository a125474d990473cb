"""Connected components of a large set of links, without any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import stored


def smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``; combined before the shuffle."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Every round links a node's larger neighbours, then its
    smaller ones, to the smallest of them (Kiveris et al., 2014), until only stars are left. The
    number of rounds grows with the logarithm of the longest chain. Nodes without links to others
    have no row; null ends and repeated links don't matter.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (
            both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct()
        )
        large = stored(large, "links")  # now every link leads from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
        # A link to the node's smallest neighbour stays; the other neighbours are linked to that.
        moved = large.join(least.where("least != most"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(least.select("a", F.col("least").alias("b")).union(moved).distinct(), "links")
        inner = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        if inner.isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
