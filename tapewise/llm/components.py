"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.llm.storage import discard, stored


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours tied to the least of them and the node itself.

    `edges` lead from a to b.  With `larger_only`, just the neighbours above the node are tied.
    """
    least = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("least"))
    tied = edges.join(least, F.col("a") == F.col("node"))
    if larger_only:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of `edges` (a, b); the component is its least node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its least one, then its smaller ones.  The number of steps
    grows with the logarithm of the longest path, and a node with very many
    neighbours is one aggregate and a join, never one group in memory.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = last = None
    while True:
        edges = stored(edges, "edges")
        if last is not None:
            discard(last)
        last = edges
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            found = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct(), "components")
            discard(edges)
            return found
        before = state
        both_ways = edges.union(edges.select("b", "a"))
        downwards = _to_least(both_ways, larger_only=True).where("a > b").distinct()
        edges = _to_least(downwards, larger_only=False).where("a > b").distinct()
