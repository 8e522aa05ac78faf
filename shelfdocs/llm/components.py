"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfdocs.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node by the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; nulls and self-links are ignored,
    repeats and direction do not matter. Returns ``node, component`` for every node with
    a link to another one; a table without links gives an empty result.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node it knows, then its smaller ones. The number of rounds grows with the
    logarithm of the longest chain. Each step is an aggregation and a join on the node, so a
    node with very many neighbours is pre-aggregated and its join partition can be split.
    """
    links = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _towards_smallest(both, F.col("b") > F.col("a"))
        links = materialise(_towards_smallest(links, F.lit(True)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def _towards_smallest(links: DataFrame, moved) -> DataFrame:
    """Link each node's chosen neighbours, and the node itself, to its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    neighbours = links.join(smallest, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    itself = smallest.select("a", F.col("least").alias("b"))
    return neighbours.union(itself).where("a <> b").distinct()
