"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.sources.sinks import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the least of itself and the ``b`` it is linked with."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    Each round first ties every node's larger neighbours, then its smaller
    ones, to the smallest node next to it. The number of rounds grows with the
    logarithm of the longest chain, and every round's links are stored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(_least_neighbour(both), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = large.join(_least_neighbour(large), "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(small.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
