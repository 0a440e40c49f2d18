"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node id that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``; null and self links are ignored, and
    nodes without links do not appear. Each pass points the neighbours of a node at the
    smallest of them, first the larger neighbours, then the smaller ones, until only
    stars around the roots are left. That takes a number of passes that grows with the
    logarithm of the longest chain. No node's neighbours are ever gathered in one row.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(lowest, "a")
        smaller = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(joined.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = staged(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())
