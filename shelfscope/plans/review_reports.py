"""Review reports over whole tables, every dataset at once.

Sentiment groups are decided per dataset: each dataset's cut points come
from its own labels, computed in one grouped pass and joined back. Counts
are pre-aggregated inside each task before any shuffle, so a dataset that
holds a large share of all rows does not funnel its rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.labels import numeric_label
from shelfscope.functions.text import is_blank, ngrams, strip_ws, words
from shelfscope.operators.sentiment import label_cuts, label_mode, with_sentiment
from shelfscope.operators.terms import dealt_by_key, in_small_tasks, term_counts, top_terms
from shelfscope.plans import triage
from shelfscope.plans.loading import load_reviews
from shelfscope.sources import sinks, tables

DATASET = ["dataset_id"]


def grouped(reviews: DataFrame, approx: bool = False) -> DataFrame:
    """Add ``sentiment_group`` with cut points computed per dataset."""
    return with_sentiment(reviews, "label", DATASET, approx=approx)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose split is exactly 'train', repeats included."""
    return tables.reviews(spark, data_dir).where(F.col("split") == F.lit(rules.DEFAULT_SPLIT))


def _share(part, whole):
    return part.cast("double") / whole.cast("double")


# ------------------------------------------------- sentiment and terms

def review_analysis_by_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               top_n: int = rules.TOP_N) -> DataFrame:
    """Top words and phrases of negative and positive reviews of every dataset's train split.

    With ``output_dir`` the term table is written partitioned by dataset
    (``terms``) next to the per-dataset group counts (``sentiment_counts``).
    """
    rows = grouped(train_rows(spark, data_dir))
    chosen = rows.where(F.col("sentiment_group").isin("negative", "positive"))
    keys = ["dataset_id", "sentiment_group"]
    top = reduce(DataFrame.unionByName, [
        top_terms(term_counts(part, "text", keys, (1, 2)), [*keys, "ngram_size"], top_n)
        for part in dealt_by_key(chosen, "text", "dataset_id")]).select(
        "dataset_id", "sentiment_group", F.col("ngram_size").cast("int").alias("ngram_size"),
        "rank", "term", "count")
    if output_dir is None:
        return top
    out = output_dir.rstrip("/")
    sinks.write_table(top, f"{out}/terms", partition_by=["dataset_id"])
    sinks.write_table(rows.groupBy("dataset_id", "sentiment_group")
                      .agg(F.count(F.lit(1)).alias("count")), f"{out}/sentiment_counts")
    return spark.read.parquet(f"{out}/terms").select(*top.columns)


def dataset_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment group counts of every dataset's train split."""
    rows = grouped(train_rows(spark, data_dir))
    return rows.groupBy("dataset_id", "sentiment_group").agg(F.count(F.lit(1)).alias("count"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word and two-word phrase count per dataset and sentiment group."""
    rows = grouped(tables.reviews(spark, data_dir))
    counts = term_counts(in_small_tasks(rows, "text"), "text", ["dataset_id", "sentiment_group"], (1, 2))
    return counts.select("dataset_id", "sentiment_group",
                         F.col("ngram_size").cast("int").alias("ngram_size"), "term", "count")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's cleaned word list and two-word phrase list."""
    tok = tables.reviews(spark, data_dir).select("review_id", "ingested_at",
                                                 words(F.col("text")).alias("words"))
    return tok.select("review_id", "ingested_at", "words", ngrams(F.col("words"), 2).alias("bigrams"))


def review_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, every raw label value: its rows, the number it reads as and its group.

    Cut points are computed per dataset over all its rows, as the term and
    model jobs use them, so a label value always maps to one group within a
    dataset. Shows which label spellings a dataset uses before a run.
    """
    rows = grouped(tables.reviews(spark, data_dir))
    counted = rows.groupBy("dataset_id", "label", "sentiment_group").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("dataset_id", "label", numeric_label(F.col("label")).alias("numeric_value"),
                          "sentiment_group", "rows")


def review_label_cuts(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Per dataset: numeric label count, the 0.35 and 0.65 cut points and the label mode."""
    reviews = tables.reviews(spark, data_dir)
    cuts = label_cuts(reviews, "label", DATASET, approx)
    every = reviews.select("dataset_id").distinct()
    return (every.join(cuts, DATASET, "left")
            .select("dataset_id",
                    F.coalesce("numeric_labels", F.lit(0)).cast("bigint").alias("numeric_labels"),
                    "lo", "hi", label_mode(F.col("numeric_labels")).alias("mode")))


def approx_label_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset label cut points from bounded-memory quantile sketches."""
    return review_label_cuts(spark, data_dir, approx=True)


def review_label_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: labels that read as numbers, unparseable labels, missing labels."""
    r = tables.reviews(spark, data_dir)
    num = numeric_label(F.col("label"))
    return r.groupBy("dataset_id").agg(
        F.count(num).alias("numeric"),
        (F.count("label") - F.count(num)).alias("unparseable"),
        (F.count(F.lit(1)) - F.count("label")).alias("missing"),
        F.count_distinct("label").alias("distinct_labels"))


# ------------------------------------------------------- profiles

def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of each dataset and the share of rows that yield English words."""
    r = tables.reviews(spark, data_dir)
    has_words = F.when(F.size(words(F.col("text"))) > 0, 1).otherwise(0)
    per_lang = r.groupBy("dataset_id", "lang").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.sum(has_words).alias("_worded"))
    ds = Window.partitionBy("dataset_id")
    return per_lang.select(
        "dataset_id", "lang", "rows",
        _share(F.col("rows"), F.sum("rows").over(ds)).alias("share"),
        _share(F.sum("_worded").over(ds), F.sum("rows").over(ds)).alias("english_words_share"))


def review_words_by_category(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Top words of negative and positive reviews per shop category, across datasets."""
    rows = grouped(tables.reviews(spark, data_dir))
    rows = (rows.where(F.col("sentiment_group").isin("negative", "positive")
                       & F.col("product_category").isNotNull())
            .withColumn("category", F.lower(strip_ws(F.col("product_category")))))
    counts = term_counts(in_small_tasks(rows, "text"), "text", ["category", "sentiment_group"], (1,))
    return top_terms(counts, ["category", "sentiment_group"], top_n).select(
        "category", "sentiment_group", "rank", "term", "count")


def review_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts per dataset and sentiment group, with their share of the month."""
    rows = grouped(tables.reviews(spark, data_dir)).where(F.col("created_at").isNotNull())
    month = F.trunc(F.to_date("created_at"), "month")
    counts = rows.groupBy("dataset_id", month.alias("month"), "sentiment_group").agg(
        F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("dataset_id", "month"))
    return counts.withColumn("share", _share(F.col("reviews"), total))


def review_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids stored more than once and how their copies differ.

    Two grouped steps instead of distinct counts over whole rows: first one
    row per version (same content apart from ingested_at) with its copies
    and distinct ingest times, then one row per review id. Both steps combine
    inside each task before shuffling, so an id with very many copies is
    reduced to its versions before it reaches a single task. Texts are
    compared by their SHA-256 and never shuffled.
    """
    r = tables.reviews(spark, data_dir).withColumn("text", F.sha2("text", 256))
    content = [c for c in r.columns if c != "ingested_at"]
    versions = r.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_distinct("ingested_at").alias("_rows"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"))
    return (versions.groupBy("review_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("_first").alias("first_ingested"),
        F.max("_last").alias("last_ingested"),
        F.sum("_rows").alias("_distinct_rows"))
        .where(F.col("copies") > 1)
        .select("review_id", "copies", "distinct_versions", "first_ingested", "last_ingested",
                (F.col("copies") - F.col("_distinct_rows")).alias("exact_copies")))


def review_length_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lengths per dataset and sentiment group, in characters and words."""
    rows = grouped(tables.reviews(spark, data_dir))
    blank = is_blank(F.col("text"))
    filled = F.when(~blank, F.col("text"))
    return rows.groupBy("dataset_id", "sentiment_group").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(blank, 1).otherwise(0)).cast("bigint").alias("empty_texts"),
        F.avg(F.length(filled)).alias("avg_chars"),
        F.max(F.length(filled)).cast("bigint").alias("max_chars"),
        F.avg(F.when(~blank, F.size(words(F.col("text"))))).alias("avg_words"))


def review_late_rows(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Rows ingested more than ``lateness_days`` after they were written, per dataset and month."""
    r = tables.reviews(spark, data_dir).where(F.col("created_at").isNotNull())
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    late = delay_us > F.lit(lateness_days * 86_400_000_000)
    return (r.groupBy("dataset_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
                 F.count(F.lit(1)).alias("total_rows"),
                 (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
            .where(F.col("late_rows") > 0))


def review_label_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How label-based sentiment groups line up with star ratings, per dataset."""
    rows = grouped(tables.reviews(spark, data_dir)).where(F.col("stars").isNotNull())
    star_group = (F.when(F.col("stars").isin(4, 5), F.lit("positive"))
                  .when(F.col("stars").isin(1, 2), F.lit("negative"))
                  .when(F.col("stars") == 3, F.lit("neutral")))
    return (rows.withColumn("star_group", star_group)
            .groupBy("dataset_id", "sentiment_group", "star_group")
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------- per product and reviewer

def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, mean stars, sentiment shares and its most common negative word."""
    clean = grouped(load_reviews(spark, data_dir, shared=True).clean)
    stats = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.sum(F.when(F.col("sentiment_group") == "positive", 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("sentiment_group") == "negative", 1).otherwise(0)).alias("_neg"))
    neg_words = term_counts(clean.where(F.col("sentiment_group") == "negative"), "text",
                            ["product_id"], (1,))
    top = top_terms(neg_words, ["product_id"], 1).select(
        "product_id", F.col("term").alias("top_negative_word"))
    return (stats.join(top, "product_id", "left")
            .select("product_id", "reviews", "avg_stars",
                    _share(F.col("_pos"), F.col("reviews")).alias("positive_share"),
                    _share(F.col("_neg"), F.col("reviews")).alias("negative_share"),
                    "top_negative_word"))


def reviewer_activity(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most active reviewers: reviews, datasets, products, mean stars, first and last."""
    clean = load_reviews(spark, data_dir).clean.where(F.col("reviewer_id").isNotNull())
    per = clean.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("dataset_id").alias("datasets"),
        F.count_distinct("product_id").alias("products"),
        F.avg("stars").alias("avg_stars"),
        F.min("created_at").alias("first_review"),
        F.max("created_at").alias("last_review"))
    return per.orderBy(F.col("reviews").desc(), F.col("reviewer_id").asc()).limit(k)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset: exact rows and HyperLogLog++ estimates of distinct reviewers and products."""
    r = tables.reviews(spark, data_dir)
    return r.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("reviewer_id", rsd).alias("reviewers"),
        F.approx_count_distinct("product_id", rsd).alias("products"))


# ------------------------------------------------- with the catalog

def dataset_stats(reviews: DataFrame) -> DataFrame:
    """Per dataset: reviews, distinct review ids, label mode and sentiment shares."""
    rows = grouped(reviews)
    cuts = label_cuts(reviews, "label", DATASET).select("dataset_id", "numeric_labels")

    def share(g):
        return _share(F.sum(F.when(F.col("sentiment_group") == g, 1).otherwise(0)),
                      F.count(F.lit(1))).alias(f"{g}_share")

    stats = rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        share("positive"), share("negative"), share("neutral"))
    return (stats.join(cuts, DATASET, "left")
            .withColumn("mode", label_mode(F.col("numeric_labels"))).drop("numeric_labels"))


def dataset_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review dataset: size, label mode and sentiment mix, beside its triage decision."""
    stats = dataset_stats(tables.reviews(spark, data_dir))
    triaged = triage.triage_catalog(tables.catalog(spark, data_dir)).select(
        "dataset_id", "decision", "overall_score")
    return stats.join(triaged, DATASET, "left").select(
        "dataset_id", "reviews", "distinct_reviews", "mode", "positive_share", "negative_share",
        "neutral_share", "decision", "overall_score")


def shortlist_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortlist with the review volume and sentiment mix of each dataset."""
    short = triage.dataset_shortlist(spark, data_dir).select(
        "dataset_id", "decision_rank", "decision", "overall_score")
    stats = dataset_stats(tables.reviews(spark, data_dir)).select(
        "dataset_id", "reviews", "positive_share", "negative_share")
    return short.join(stats, DATASET, "left").select(
        "dataset_id", "decision_rank", "decision", "overall_score",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "positive_share", "negative_share")


# ------------------------------------------------------------ splits

def _split_name(c):
    return F.lower(strip_ws(c))


def split_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared split sizes against the review rows actually present."""
    declared = (tables.splits(spark, data_dir)
                .groupBy("dataset_id", _split_name(F.col("split")).alias("split"))
                .agg(F.sum("num_rows").alias("declared_rows"), F.lit(True).alias("_listed")))
    actual = (tables.reviews(spark, data_dir).where(F.col("split").isNotNull())
              .groupBy("dataset_id", _split_name(F.col("split")).alias("split"))
              .agg(F.count(F.lit(1)).alias("actual_rows")))
    both = declared.join(actual, ["dataset_id", "split"], "full")
    actual_rows = F.coalesce("actual_rows", F.lit(0)).cast("bigint")
    status = (F.when((actual_rows == 0) & F.col("declared_rows").isNotNull(), F.lit("missing"))
              .when(F.col("_listed").isNull(), F.lit("undeclared"))
              .when(F.col("declared_rows").isNull(), F.lit("unknown"))
              .when(F.col("declared_rows") == actual_rows, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("dataset_id", "split", "declared_rows", actual_rows.alias("actual_rows"),
                       status.alias("status"))


def dataset_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed dataset: splits, configs, declared sizes, file formats and last refresh."""
    s = tables.splits(spark, data_dir)
    return s.groupBy("dataset_id").agg(
        F.sort_array(F.collect_set(_split_name(F.col("split")))).alias("splits"),
        (F.count_distinct("config_name")
         + F.max(F.when(F.col("config_name").isNull(), 1).otherwise(0))).cast("bigint").alias("configs"),
        F.sum("num_rows").alias("declared_rows"),
        F.sum("num_bytes").alias("declared_bytes"),
        F.sort_array(F.collect_set("file_format")).alias("formats"),
        F.max("updated_at").alias("last_update"))
