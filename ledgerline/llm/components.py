"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node (the larger or the smaller ones) to its smallest neighbour."""
    if larger_only:
        near = links.union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    joined = near.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node that has a link.

    ``links`` has two columns of the same ordered type.  Each round turns every
    neighbourhood into a star around its smallest node, until the links stay
    the same.  Nothing but a checksum of the links reaches the driver, and each
    round's links are checkpointed, so a lost executor costs one round.
    Links with a null end and links of a node to itself are left out.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    seen = None
    while True:
        links = _star(_star(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        seen = now
