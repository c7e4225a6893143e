"""Connected components of a graph, by alternating star joins.

Each step hangs the neighbours of a node on the smallest id that the node knows, until every component is a
star around its smallest id. Steps are aggregates and joins over the links, so a node with a third of all
links is spread over tasks like any skewed join, and the number of steps grows with the logarithm of a
component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import stored_values


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links `a > b` with each node's larger neighbours, or else its smaller ones and itself, hung on the smallest id it knows."""
    known = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = known.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = known.join(least, "a").filter("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if larger else moved.unionByName(least.select("a", F.col("least").alias("b")))).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest id that can be reached) of every node with a link. `links`: a, b (bigint)."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links = stored_values(links, "links")
    settled = False
    while not settled:
        before, links = links, stored_values(_hang(_hang(links, True), False), "links")
        settled = links.count() == before.count() and not links.exceptAll(before).limit(1).count()
    ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
