"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import stored


def _halves(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its other) neighbours to the least node around it."""
    sides = _halves(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    linked = sides.join(least, sides["a"] == least["node"])
    moved = linked.filter(F.col("b") > F.col("a")) if larger else linked.filter(F.col("b") != F.col("m")).union(linked.withColumn("b", F.col("a")))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable over ``edges`` (columns ``a, b``), for every node on an edge.

    Alternates two steps that link neighbours of a node to the least of them, until
    every node hangs on its component's least node. Stars form in a number of steps
    logarithmic in the length of the longest chain, and no step gathers a node's
    neighbours in one place.
    """
    edges = stored(edges.filter("a != b").distinct(), "edges")
    seen = None
    while True:
        total = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0))).first()
        if total == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        seen = total
        edges = stored(_towards_least(_towards_least(edges, True), False), "edges")
