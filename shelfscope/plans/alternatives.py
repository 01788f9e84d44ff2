"""Open and licensed datasets to use instead of shortlisted ones that are gated or have no licence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.plans.text_search import catalog_words
from shelfscope.plans.triage import dataset_shortlist, first_listing, triage_catalog
from shelfscope.session import reuse
from shelfscope.sources import tables

# Up to this many words of the datasets asked for are sent to every task.
MOST_SENT = 200_000


def similar_datasets(profiles: DataFrame, asked: DataFrame, offered: DataFrame, k: int = 5) -> DataFrame:
    """Per dataset in ``asked`` (dataset_id) the ``k`` most similar of ``offered`` (alternative_id, catalog_pos, ...).

    ``profiles`` has every dataset once with its distinct words (id, words). Words weigh
    more the fewer datasets have them; similarity is the cosine of the weighted words.
    The words of an offered dataset stay in one task, where they meet those of the
    datasets asked for: pairs are summed up there, and only the best of each task leave it.
    """
    total = profiles.count()
    listed = profiles.select("id", F.explode("words").alias("word"))
    weights = reuse(listed.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < total).select(
        "word", F.pow(F.ln(F.lit(float(total)) / F.col("n")), 2).alias("weight")))
    sizes = reuse(listed.join(weights, "word").groupBy("id").agg(F.sum("weight").alias("size")))
    ours = reuse(profiles.join(asked.select(F.col("dataset_id").alias("id")), "id", "left_semi").join(sizes, "id")
                 .select(F.col("id").alias("dataset_id"), F.col("size").alias("own"), F.explode("words").alias("word"))
                 .join(weights, "word"))
    ours = F.broadcast(ours) if ours.count() <= MOST_SENT else ours
    key = F.col("id").alias("alternative_id")
    theirs = (profiles.select(key, "words").join(sizes.select(key, "size").hint("merge"), "alternative_id")
              .join(offered.hint("merge"), "alternative_id"))
    others = [c for c in theirs.columns if c != "words"]
    scored = (theirs.select(*others, F.explode("words").alias("word")).join(ours, "word")
              .groupBy("dataset_id", "own", *others).agg(F.sum("weight").alias("shared"))
              .withColumn("similarity", F.round(F.col("shared") / F.sqrt(F.col("own") * F.col("size")), 6)).where("similarity > 0"))
    best = Window.partitionBy("dataset_id").orderBy(F.desc("similarity"), "catalog_pos")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def dataset_alternatives(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each shortlisted dataset that can't be used as it is, the most similar ones that can."""
    catalog = tables.catalog(spark, data_dir)
    asked = dataset_shortlist(spark, data_dir).where(F.col("decision").isin("check access", "check licence")).select("dataset_id")
    offered = triage_catalog(catalog).where("access = 'public' AND licence <> ''").select(
        F.col("dataset_id").alias("alternative_id"), "catalog_pos", "decision")
    words = catalog.select("id", "catalog_pos", F.array_distinct(catalog_words()).alias("words"))
    return similar_datasets(reuse(first_listing(words).select("id", "words")), asked, offered, k).select("dataset_id", "rank", "alternative_id", "similarity", "decision")
