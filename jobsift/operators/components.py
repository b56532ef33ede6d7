"""Groups of rows that are connected by links, chains included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import checkpoint_root


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the least of them.

    ``links`` go from a greater node ``a`` to a smaller ``b``.  With
    ``both_ways`` a node's greater neighbours are moved to its least
    neighbour, otherwise its smaller ones and the node itself.
    """
    near = links.select("a", "b")
    if both_ways:
        near = near.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("_least"))
    if both_ways:
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(
            least.select("a", F.col("_least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of
    ``links`` (two columns of numbers, in any order) but the roots themselves.

    Both directions of pointing alternate until nothing changes, which takes a
    few passes even for long chains.  A node with very many links is reduced
    to its minimum before the shuffle, so no task gathers its neighbours.
    Repeated links, links to oneself and links with a null change nothing.
    """
    checkpoint_root(links.sparkSession)
    one, two = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), (one != two).alias("_differ"))
    links = links.where("_differ").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = _to_least(_to_least(links, True), False).checkpoint()
