"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.llm.common import stored


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, in a table of its own so that a join with it can
    split a node with very many links."""
    return stored(edges.groupBy("a").agg(F.min("b").alias("least")), "links_least")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named
    after its smallest node.

    In turn, each node's larger neighbours and then its smaller ones are linked to the
    smallest node around it instead.  The links end as stars around the smallest nodes after
    a number of turns that grows with the logarithm of the longest path."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        large = (both.where("b > a").join(_least(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = stored(large, "links")
        small = large.join(_least(large), "a")
        edges = stored(small.select("a", F.col("least").alias("b")).union(
            small.where("b <> least").select("b", "least")).distinct(), "links")
