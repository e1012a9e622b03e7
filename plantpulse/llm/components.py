"""Connected components of a link table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import materialise


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Component of every linked node: rows (node, component), named by its smallest node.

    ``links`` has the columns a and b (bigint, never null). Each round points
    the larger neighbours of a node at its smallest neighbour, then the smaller
    ones, which halves the distance to the smallest node; it ends when all
    nodes point at it. Links are deduplicated in each round, so a round never
    holds more rows than the link table.
    """
    links = materialise(_facing_down(links), name)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, "b > a")  # a's larger neighbours
        smaller = _to_smallest(_facing_down(larger), "true")
        after = materialise(smaller.distinct(), name)
        # the same links again: every node points at the smallest of its component
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _facing_down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, which: str) -> DataFrame:
    """Point the chosen neighbours of each node, and the node itself, at the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.filter(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).filter("a != b")
