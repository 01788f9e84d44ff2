"""Ranked search of the catalog's ids, descriptions and tags (Okapi BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.plans.triage import first_listing, search_hits
from shelfscope.session import reuse
from shelfscope.sources import tables

# Saturation of repeated words and weight of the document's length.
K1, B = 1.2, 0.75


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0)


def catalog_words() -> Column:
    """The words of a catalog row's id, description and tags."""
    return _words(F.concat_ws(" ", "id", "description", "tags"))


def ranked_search(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term its ``hit_limit`` best datasets: term_ord, term, rank, dataset_id, score.

    Only occurrences of searched words leave the scan of the catalog.
    """
    docs = first_listing(catalog).select(
        "id", "catalog_pos", catalog_words().alias("words"))
    docs = reuse(docs.withColumn("length", F.size("words")))
    whole = docs.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    searched = terms.select("term_ord", "term", "hit_limit", F.explode(F.array_distinct(_words(F.col("term")))).alias("word"))
    found = reuse(docs.select("id", "catalog_pos", "length", F.explode("words").alias("word"))
                  .join(searched.select("word").distinct(), "word")
                  .groupBy("word", "id", "catalog_pos", "length").agg(F.count(F.lit(1)).alias("f")))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(1 + (F.lit(whole["n"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = K1 * (1 - B) + K1 * B * F.col("length") / F.lit(whole["mean"])
    scored = (found.join(searched.join(holding, "word"), "word")
              .groupBy("term_ord", "term", "hit_limit", "id", "catalog_pos")
              .agg(F.round(F.sum(rarity * (K1 + 1) * F.col("f") / (F.col("f") + length)), 6).alias("score")))
    best = Window.partitionBy("term_ord").orderBy(F.desc("score"), "catalog_pos")
    most = terms.agg(F.max("hit_limit")).first()[0] or 0
    return (scored.withColumn("rank", F.row_number().over(best))
            .where((F.col("rank") <= F.lit(most)) & (F.col("rank") <= F.col("hit_limit")))
            .select("term_ord", "term", "rank", F.col("id").alias("dataset_id"), "score"))


def catalog_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best datasets per search term by all their text, and whether the id search lists them too."""
    ranked = ranked_search(tables.catalog(spark, data_dir), tables.search_terms(spark, data_dir))
    by_id = search_hits(spark, data_dir).select("term_ord", "dataset_id").distinct().withColumn("_by_id", F.lit(True))
    return (ranked.join(by_id, ["term_ord", "dataset_id"], "left")
            .select("term_ord", "term", "rank", "dataset_id", "score",
                    F.coalesce("_by_id", F.lit(False)).alias("found_by_id")))
