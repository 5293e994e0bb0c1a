"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.blocks import staged


def _state(links: DataFrame) -> tuple:
    """Tells two sets of distinct links apart, however many they are."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every node in ``links (a, b)``; the smallest id names the component.

    Each round joins every node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes; the number
    of rounds grows with the logarithm of the longest chain.  Rounds are written
    to shared storage.  A node with very many links is one row for each task in
    the minima, and its links are an ordinary skewed join.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = staged(small, "links")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("v").alias("id")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                roots.withColumn("component_id", F.col("id")))
