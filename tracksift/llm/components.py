"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of
    ``links`` (columns a and b, not null).

    Each round links every node's larger neighbours to its smallest one, then every
    node's smaller neighbours; the graph shrinks to stars in a number of rounds that
    grows with the logarithm of its size.  No step gathers a node's neighbours."""
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        after = cut_lineage(small.where("a <> b").distinct())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots).distinct()
