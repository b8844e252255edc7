"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.frames import stored


def _pull_to_least(links: DataFrame, include_self: bool) -> DataFrame:
    """For each node u and its neighbours v of ``links`` (u, v): v linked to the least of u and its v."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("least"))
    pulled = links.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return pulled.union(least.select("u", F.col("least").alias("v"))) if include_self else pulled


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Two steps alternate until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node near it. Both steps
    keep the graph connected as it was, and the number of links never grows.
    Each pass is stored, so a lost executor costs one pass at most. No links
    give no rows.
    """
    current = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("least"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .where("u <> v").distinct())
        current = stored(_pull_to_least(large, include_self=True).where("u <> v").distinct(), "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
