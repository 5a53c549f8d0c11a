"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import stored


def _lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the node's smallest neighbour, or to the node itself."""
    both = edges.union(edges.select("b", "a"))
    low = _lower_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lower_neighbour(edges), "a")
    moved = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(joined.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates the two star operations until the edges no longer change. Only
    edges move between steps, each step is stored in the shared folder, and the
    program that runs it sees nothing but a count and a checksum.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        new = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state or not new[0]:
            break
        state = new
        current = stored(_small_star(_large_star(current)), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
