"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import staged


def _hang(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node next to it, itself included."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node that
    it reaches. Links may repeat, point either way or join a node to itself.

    Rounds of two steps hang the neighbours of each node on the smallest of them:
    first the larger neighbours, then the smaller ones. Both are a grouped minimum
    and a join on the node, so a node with very many links is summed before the
    shuffle and split by the skew join; the number of rounds grows with the
    logarithm of the longest path. The end is a table where nothing changes.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = staged(links.distinct(), "links"), None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = total
        both = links.union(links.select("b", "a"))
        up = both.join(_hang(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        up = up.distinct()
        down = up.join(_hang(up), "a")
        links = down.select("b", "root").union(down.select("a", "root")).toDF("a", "b")
        links = staged(links.where("a != b").distinct(), "links")
