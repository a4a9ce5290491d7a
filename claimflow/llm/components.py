"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.materialize import materialize


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them and the node itself.

    With ``larger`` the neighbours above the node, else those below it and the node. The least
    neighbour comes from a partial aggregate, so no node's neighbours meet in one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = near.join(least, "a")
    moved = moved.where("b > a") if larger else moved.unionByName(
        least.select("a", F.col("a").alias("b"), "low"))
    return moved.where("b != low").select(F.col("low").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``links`` (columns a and b).

    Links are turned alternately toward least neighbours above and below each node until every
    node is linked to its component's least node alone; rounds grow with the logarithm of the size.
    """
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = materialize(_toward_least(_toward_least(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
