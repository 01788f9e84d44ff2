"""Reports over the whole catalog: counts by licence, language, task, tag,
owner, access flag and decision, duplicate listings and term overlap.

Each report starts from one row per distinct dataset id (its first
listing) or from the triaged catalog, and is a grouped aggregation that
Spark pre-aggregates inside each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.text import card_values, parse_card, strip_ws
from shelfscope.operators.scoring import access_of, normalize_catalog
from shelfscope.plans import triage
from shelfscope.sources import tables


def _first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.first_listing(tables.catalog(spark, data_dir))


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the triaged catalog splits by category and decision."""
    t = triage.triage_catalog(tables.catalog(spark, data_dir))
    return t.groupBy("category", "decision").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.sum("downloads").alias("total_downloads"),
        F.avg("overall_score").alias("avg_overall_score"),
        F.max("overall_score").alias("max_overall_score"))


def licence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct datasets per declared licence text ('' when missing), with their share."""
    flat = normalize_catalog(_first_listings(spark, data_dir))
    per = flat.groupBy("licence").agg(F.count(F.lit(1)).alias("datasets"))
    # One scalar: the number of distinct ids, the denominator of every share.
    total = flat.count()
    return per.withColumn("share", F.col("datasets") / F.lit(float(total) if total else None))


def _declared(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """One row per (distinct id, declared value) of a card field."""
    first = _first_listings(spark, data_dir)
    return first.select("id", "gated", F.explode(card_values(parse_card("card_data"), key)).alias("value"))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many datasets declare each language value in their card."""
    return (_declared(spark, data_dir, "language").groupBy(F.col("value").alias("language"))
            .agg(F.count(F.lit(1)).alias("datasets")))


def task_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets declaring each task category, and how many of them are gated."""
    d = _declared(spark, data_dir, "task_categories")
    gated = F.when(access_of(F.col("gated")) == "gated", 1).otherwise(0)
    return d.groupBy(F.col("value").alias("task_category")).agg(
        F.count(F.lit(1)).alias("datasets"), F.sum(gated).cast("bigint").alias("gated_datasets"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets carrying each trimmed tag, with their total downloads."""
    first = _first_listings(spark, data_dir)
    trimmed = F.array_distinct(F.filter(F.transform(F.coalesce("tags", F.array().cast("array<string>")),
                                                    lambda t: strip_ws(t)),
                                        lambda t: t.isNotNull() & (t != F.lit(""))))
    per = first.select(F.coalesce("downloads", F.lit(0)).alias("downloads"),
                       F.explode(trimmed).alias("tag"))
    return per.groupBy("tag").agg(F.count(F.lit(1)).alias("datasets"),
                                  F.sum("downloads").alias("total_downloads"))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner (id text before the first '/'): datasets, popularity, strong candidates."""
    t = triage.triage_catalog(tables.catalog(spark, data_dir))
    strong = F.when(F.col("decision") == "strong candidate", 1).otherwise(0)
    return (t.withColumn("owner", F.substring_index("dataset_id", "/", 1))
            .groupBy("owner").agg(
                F.count(F.lit(1)).alias("datasets"),
                F.sum("downloads").alias("total_downloads"),
                F.sum("likes").alias("total_likes"),
                F.sum(strong).cast("bigint").alias("strong_candidates"),
                F.max("overall_score").alias("best_overall_score")))


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw gate flag value (null included) and the access it maps to."""
    c = tables.catalog(spark, data_dir)
    return (c.groupBy("gated").agg(F.count(F.lit(1)).alias("rows"))
            .select("gated", access_of(F.col("gated")).alias("access"), "rows"))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once, and whether their copies agree apart from position."""
    c = tables.catalog(spark, data_dir)
    content = [x for x in c.columns if x != "catalog_pos"]
    return (c.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("catalog_pos").alias("first_pos"),
        F.max("catalog_pos").alias("last_pos"),
        F.count_distinct(F.struct(*content)).alias("_versions"))
        .where(F.col("copies") > 1)
        .select("id", "copies", "first_pos", "last_pos", (F.col("_versions") == 1).alias("identical")))


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of terms, how many datasets both hit.

    Datasets are first collapsed to the set of terms that hit them and the
    sets are counted; pairs are expanded from the distinct sets only, so
    the work grows with the number of term combinations, not datasets.
    """
    hits = triage.search_hits(spark, data_dir).select("term_ord", "dataset_id").distinct()
    sets = (hits.groupBy("dataset_id").agg(F.sort_array(F.collect_set("term_ord")).alias("terms"))
            .groupBy("terms").agg(F.count(F.lit(1)).alias("datasets")))
    pairs = sets.select("datasets", F.explode(F.flatten(F.transform(
        "terms", lambda a: F.transform(F.filter("terms", lambda b: b > a),
                                       lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    shared = pairs.groupBy(F.col("p.a").alias("term_ord_a"), F.col("p.b").alias("term_ord_b")).agg(
        F.sum("datasets").alias("shared"))
    per_term = hits.groupBy("term_ord").agg(F.count(F.lit(1)).alias("hits"))
    a = per_term.select(F.col("term_ord").alias("term_ord_a"), F.col("hits").alias("hits_a"))
    b = per_term.select(F.col("term_ord").alias("term_ord_b"), F.col("hits").alias("hits_b"))
    return (shared.join(a, "term_ord_a").join(b, "term_ord_b")
            .select("term_ord_a", "term_ord_b", "shared", "hits_a", "hits_b"))


def dataset_best_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hit dataset: the term that scores it highest beside the term the shortlist kept."""
    s = triage.search_hits_scored(spark, data_dir)
    best = F.min(F.struct((-F.col("overall_score")).alias("neg"), "term_ord", "hit_rank",
                          "overall_score"))
    kept = F.min(F.struct("term_ord", "hit_rank", "overall_score"))
    return (s.groupBy("dataset_id").agg(best.alias("_best"), kept.alias("_kept"),
                                        F.count_distinct("term_ord").alias("terms"))
            .select("dataset_id", F.col("_best.term_ord").alias("best_term_ord"),
                    F.col("_best.overall_score").alias("best_score"),
                    F.col("_kept.term_ord").alias("kept_term_ord"),
                    F.col("_kept.overall_score").alias("kept_score"), "terms"))


def approx_download_percentiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Per category of the triaged catalog: datasets and sketched download percentiles."""
    t = triage.triage_catalog(tables.catalog(spark, data_dir))
    pct = F.percentile_approx("downloads", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("category").agg(F.count(F.lit(1)).alias("datasets"), pct.alias("_p"))
            .select("category", "datasets", *[F.col("_p")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))]))


def catalog_card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which card metadata keys occur across the distinct datasets, and how often.

    Only cards that parse as a JSON object count, as in the triage. Keys keep
    their case, so a capitalized ``License`` shows up beside ``license``;
    ``read_by_triage`` marks the keys the scoring reads.
    """
    first = _first_listings(spark, data_dir)
    is_object = F.schema_of_variant(parse_card(F.col("card_data"))).startswith("OBJECT")
    keys = F.when(is_object, F.array_distinct(F.json_object_keys("card_data")))
    per_dataset = first.select("id", F.explode(keys).alias("key"))
    return (per_dataset.groupBy("key").agg(F.count(F.lit(1)).alias("datasets"))
            .select("key", "datasets", F.col("key").isin(*rules.CARD_KEYS).alias("read_by_triage")))
