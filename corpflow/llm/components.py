"""Connected components of a graph given as pairs, with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.llm.staging import staged


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the least node next to it: the larger neighbours, or the node and its smaller ones."""
    if larger:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = staged(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    if larger:
        moved = edges.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return staged(moved.where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node but the roots.

    ``edges`` has two long columns. Stars around small nodes take over their
    neighbours' links, first the larger then the smaller ones, until nothing
    changes; the number of turns grows with the logarithm of the longest path.
    """
    edges = staged(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        edges = _to_least(_to_least(edges, True), False)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
