"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest node.

    Links are rewired to ever smaller neighbours until each node points at its
    component's smallest one. A round is two aggregates and two joins, so a
    node with very many links is combined on the map side and split by joins;
    rounds grow with the logarithm of the number of nodes.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        own = least.where("root < a").select("a", F.col("root").alias("b"))
        down = larger.union(own).where("a > b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        new = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
        new = stored(new.where("a > b").distinct(), "links")
        if _same(links, new):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(new.select("b", "b").distinct())
        links = new


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by count and checksum."""
    sums = [df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)")), F.sum(F.hash("b", "a").cast("long"))).first() for df in (x, y)]
    return sums[0] == sums[1]
