"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import land


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (a, b): the smallest id it can reach.

    Each step hangs a node's neighbours on the smallest of them, first those
    above the node and then those below, until every node hangs on its smallest.
    Steps are aggregates and joins, so a node may have any number of links.
    """
    edges = land(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = land(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id")
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
