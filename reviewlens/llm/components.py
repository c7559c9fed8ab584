"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def with_least(edges: DataFrame) -> DataFrame:
    """Add ``least``, the least neighbour of ``a``.  Summed up before the shuffle, so hubs are no burden."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the ends of edges ``a``, ``b`` with the least node of their component.

    Returns ``node`` and ``component`` for each node that has an edge; edges from a node
    to itself and null ends do not count.  Alternates two steps until nothing changes: link greater
    neighbours to the least one, then link all smaller ones to it.  Both keep
    components whole and the number of edges bounded, and the number of rounds grows
    with the logarithm of the number of nodes.  Each round is saved.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = (
            with_least(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        starred = with_least(greater)
        edges = cut_lineage(
            starred.select("a", F.col("least").alias("b"))
            .union(starred.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
