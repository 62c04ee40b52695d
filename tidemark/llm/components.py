"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node on the node's least neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them (links point to the smaller node)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").union(moved).distinct()


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The component of every linked node: (id, component), component being its least node.

    ``links`` holds pairs (a, b) in either order; pairs with a null and loops
    are ignored, repeats are harmless, and without links the result is empty.
    Every contraction is one aggregate and one join on the links, so a node
    with very many links is split like any skewed join key, and the number of
    contractions grows with the logarithm of the longest chain.
    """
    edges = space.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        edges = space.save(_small_star(_large_star(edges)))
