"""Connected components of a stored graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) with the smallest node it reaches: node, root.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour. Edges never outnumber those of the round before, and the
    rounds grow with the logarithm of the graph. Every round is stored, so lost
    executors can't change it.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "component-edges")
    mark = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        mark = seen
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("k")).agg(F.least(F.min("v"), F.col("k")).alias("m"))
        large = (both.where("v > u").join(least, F.col("u") == F.col("k"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "component-edges")
        lowest = large.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        small = large.join(lowest, F.col("u") == F.col("k"))
        edges = stored(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(lowest.select(F.col("k").alias("u"), F.col("m").alias("v"))).distinct(),
                       "component-edges")
