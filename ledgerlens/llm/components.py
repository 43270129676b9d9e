"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", "least")
    return both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), least.alias("b")).distinct()


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of these."""
    joined = links.join(_least(links), "a")
    others = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(joined.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node (a) but the least of its component, with that one (b).

    `links` has a and b of one type that can be ordered; order, repeats and links of a
    node to itself don't matter. The two steps above alternate until the links form
    stars, after about as many turns as the logarithm of the number of nodes. Only
    the number of links and a checksum reach Spark's driver.
    """
    larger = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a != b").select(larger[0].alias("a"), larger[1].alias("b")).distinct(), "links")
    checksum = F.count("*"), F.bit_xor(F.xxhash64("a", "b"))
    before = None
    while (now := tuple(links.agg(*checksum).first())) != before:
        before = now
        links = stored(_among_smaller(_towards_least(links)), "links")
    return links
