"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.llm.scratch import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not its component's smallest.

    ``edges`` has columns ``a`` and ``b``. Large-star and small-star steps take
    turns until nothing changes: each step links the neighbours of a node to
    the smallest of them, so the number of steps grows with the logarithm of
    the longest chain and no step gathers a component in one task.
    """
    edges = stored(_directed(edges), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        large = _linked_to_smallest(both, F.col("b") > F.col("a"))
        last, edges = edges, stored(_directed(_linked_to_smallest(_directed(large), F.lit(True), own=True)), "edges")
        discard(last)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _linked_to_smallest(edges: DataFrame, keep, own: bool = False) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    linked = edges.where(keep).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(smallest.select("a", F.col("m").alias("b"))) if own else linked
