"""Connected components of a graph by alternating star rounds, without collecting any neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Each round points neighbours to the smallest node next to them, first larger ones, then smaller ones,
    until every node points to the smallest of its component. Rounds grow with the logarithm of the
    longest path. Each is checkpointed, so that a lost executor does not bring earlier rounds back.
    """
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        down = (
            larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
            .where("u > v").distinct().checkpoint()
        )
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
