"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its least node.

    Large-star and small-star steps in turn hang every node on the least neighbour it
    knows until nothing changes, in a number of steps that grows with the logarithm of
    the graph. Links are only joined and aggregated, so a node may have any number.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        # a large star moves greater neighbours, a small star the node and its lesser ones
        moved = both.join(least, "a").select(
            F.when(F.col("b") != F.col("least"), F.col("b")).alias("a"), F.col("least").alias("b"),
            F.col("a").alias("centre"))
        if large:
            moved = moved.where(F.col("a") > F.col("centre"))
        hung = moved.select("a", "b") if large else moved.select("a", "b").union(
            least.select("a", F.col("least").alias("b")))
        return hung.where(F.col("a") != F.col("b")).distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        after = stored(star(star(edges, True), False), "links")
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if after.agg(F.count("*"), same).first() == edges.agg(F.count("*"), same).first():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
