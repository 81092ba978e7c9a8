"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (two columns of
    numbers, any names); ``component`` is the smallest node reachable.

    Links are replaced by links to ever smaller nodes until each component is
    a star around its smallest node, which takes a few rounds even for long
    chains.  Each round groups with partial sums and joins, so a node with
    very many neighbours never needs them in one task's memory.  Nodes
    without links don't appear."""
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct()
    links, before = staged(links, "components"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = mark
        links = staged(_smaller_to_smallest(_larger_to_smallest(links).distinct()).distinct(), "components")
