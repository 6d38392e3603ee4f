"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.sources.storage import Stages


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``; returns ``node`` and ``component``
    for every node in it.  Each round joins all neighbours of a node to the
    smallest of them (first the larger ones, then the smaller ones), until
    every component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the longest path.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    with Stages(links.sparkSession) as stages:
        edges = stages.store(edges, "component_links")
        before = None
        while True:
            both = edges.union(edges.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
            large = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            large = stages.store(large.where("a != b").distinct(), "component_links")
            stages.remove(edges)
            least = large.groupBy("a").agg(F.min("b").alias("m"))
            small = large.join(least.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            edges = stages.store(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "component_links")
            stages.remove(large)
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == before:
                break
            before = now
        stages.keep(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
