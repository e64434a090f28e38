"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has ``a`` and ``b``.  Each round links every node's larger neighbours, then
    its smaller ones, to the smallest node around it, until nothing moves and each component
    is a star.  The number of rounds grows with the logarithm of the longest chain, and no
    step brings a component together in one place.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = saved(smaller.union(least).where("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
