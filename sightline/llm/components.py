"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.storage import checkpointed


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node a to the smallest node among them and a.

    With ``both_ways`` only neighbours larger than a move (large star);
    otherwise links point from larger to smaller nodes and all move (small
    star).  The smallest neighbour comes from an aggregation and a join, so a
    node with very many links is never gathered in one task.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = links.join(smallest, "a")
    if both_ways:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: bigint) that is not the smallest of its component, that smallest node.

    Alternates large-star and small-star steps until the links no longer
    change: each node then links to the root of its component.  Links of a node
    to itself are ignored.  Returns columns a (node) and b (root).
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a > b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links
        state = now
        links = checkpointed(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
