"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.exchange import saved


def _lowest(neighbours: DataFrame) -> DataFrame:
    """Each node ``a`` of the rows (a, b) with the smallest of itself and its neighbours."""
    return neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links (a, b).

    Links may repeat and point either way. Each round moves the larger neighbours of a node to its
    smallest one, and then the smaller ones too, until every node hangs on its component's smallest
    node. Rounds grow with the logarithm of the longest chain. Null ends are ignored.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.where("a != b").distinct(), "links")
        low = _lowest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.union(low.select("a", "low")).where("a != b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
