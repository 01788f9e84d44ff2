"""Connected components of a distributed edge list, without gathering edges anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours (only the larger ones, or only the smaller ones) to its smallest neighbour.

    The smallest neighbour comes from a partial aggregation and is joined back,
    so a node with very many neighbours is never one group: adaptive execution
    splits its rows of the join.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = both.join(least, "a")
    if larger_only:
        met = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        met = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return met.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round turns every neighbourhood into a star around its smallest node,
    first over the larger and then over the smaller neighbours, until nothing
    changes: a number of rounds that grows with the logarithm of the longest
    path. Every round is stored on shared storage. Null ends and loops are ignored.
    """
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    stars = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = stars.agg(*mark).first()
    while before[0]:
        stars = stored(_to_smallest(_to_smallest(stars, True), False), "stars")
        after = stars.agg(*mark).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
