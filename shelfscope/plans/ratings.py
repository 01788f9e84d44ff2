"""Product ratings corrected for strict and generous reviewers.

Every product and every reviewer has an effect on the stars of a review. The
effects are the solution of a regularized least-squares problem, found by
conjugate gradients: each step is a join of the review counts with the current
effects and a grouped sum, so neither products nor reviewers leave Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.loading import load_reviews
from shelfscope.session import reuse


def solve_effects(edges: DataFrame, nodes: DataFrame, shrink: float, tolerance: float = 5e-4) -> DataFrame:
    """Rows (node, effect) that solve diagonal * effect + sum of n * neighbour's effect = target.

    ``nodes`` has (node, diagonal, target), ``edges`` (node, other, n) in both
    directions. As all eigenvalues are at least ``shrink``, the remainder
    bounds the error: no effect is off by more than ``tolerance`` at the end.
    """
    state = nodes.select("node", "diagonal", F.lit(0.0).alias("effect"), F.col("target").alias("rest"),
                         (F.col("target") / F.col("diagonal")).alias("way"))
    size = state.agg(F.sum(F.col("rest") * F.col("way")).alias("scaled"), F.sum(F.col("rest") ** 2).alias("plain")).first()
    while size["plain"] and size["plain"] ** 0.5 > shrink * tolerance:
        heard = (edges.join(state.select(F.col("node").alias("other"), "way"), "other")
                 .groupBy("node").agg(F.sum(F.col("n") * F.col("way")).alias("heard")))
        moved = reuse(state.join(heard, "node", "left").withColumn(
            "change", F.col("diagonal") * F.col("way") + F.coalesce("heard", F.lit(0.0))).drop("heard"))
        step = size["scaled"] / moved.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        rest = F.col("rest") - F.lit(step) * F.col("change")
        after = moved.agg(F.sum(rest ** 2 / F.col("diagonal")).alias("scaled"), F.sum(rest ** 2).alias("plain")).first()
        state = moved.select(
            "node", "diagonal", (F.col("effect") + F.lit(step) * F.col("way")).alias("effect"), rest.alias("rest"),
            (rest / F.col("diagonal") + F.lit(after["scaled"] / size["scaled"]) * F.col("way")).alias("way"))
        size = after
    return state.select("node", "effect")


def adjusted_ratings(reviews: DataFrame, shrink: float = 5.0) -> DataFrame:
    """Per product its reviews, their mean stars and the mean adjusted for reviewers and few reviews.

    Reviews without a reviewer count with no reviewer effect; those without stars are left out.
    """
    cells = reuse(reviews.where(F.col("stars").isNotNull()).groupBy("product_id", "reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    mean = cells.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    product = F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("id"))
    reviewer = F.struct(F.lit("reviewer").alias("kind"), F.col("reviewer_id").alias("id"))
    known = cells.where(F.col("reviewer_id").isNotNull())
    edges = reuse(known.select(product.alias("node"), reviewer.alias("other"), "n")
                  .unionByName(known.select(reviewer.alias("node"), product.alias("other"), "n")))
    sums = (cells.select(product.alias("node"), "n", "stars").unionByName(known.select(reviewer.alias("node"), "n", "stars"))
            .groupBy("node").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars")))
    nodes = reuse(sums.select("node", "reviews", "stars", (F.col("reviews") + F.lit(shrink)).alias("diagonal"),
                              (F.col("stars") - F.lit(mean) * F.col("reviews")).alias("target")))
    effects = solve_effects(edges, nodes, shrink)
    return (nodes.where(F.col("node.kind") == "product").join(effects, "node")
            .select(F.col("node.id").alias("product_id"), "reviews", (F.col("stars") / F.col("reviews")).alias("avg_stars"),
                    (F.lit(mean) + F.col("effect")).alias("adjusted_stars")))


def product_adjusted_ratings(spark: SparkSession, data_dir: str, shrink: float = 5.0) -> DataFrame:
    """Ratings by which products can be compared fairly, whoever reviewed them."""
    return adjusted_ratings(load_reviews(spark, data_dir).clean, shrink)
