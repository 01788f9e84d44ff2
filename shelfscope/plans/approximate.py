"""Approximate review reports for very large tables, and any-table profiles.

``approx_top_words`` keeps a frequent-items sketch of bounded size per (dataset,
sentiment group), so neither memory nor shuffle grows with the vocabulary.
``approx_sentiment_counts`` scales the counts of a seeded
Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.operators.profiling import column_summary
from shelfscope.operators.terms import term_occurrences
from shelfscope.plans.review_reports import grouped, train_rows
from shelfscope.sources import tables

GROUP = ["dataset_id", "sentiment_group"]

def approx_top_words(spark: SparkSession, data_dir: str, top_n: int = rules.TOP_N,
                     tracked: int = 20_000) -> DataFrame:
    """Estimated top words per dataset and sentiment group, from sketches of ``tracked`` words."""
    rows = grouped(tables.reviews(spark, data_dir))
    words = term_occurrences(rows, "text", GROUP, (1,)).select(*GROUP, "term")
    top = words.groupBy(*GROUP).agg(F.expr(f"approx_top_k(term, {top_n}, {tracked})").alias("top"))
    return top.select(*GROUP, F.explode("top").alias("found")).select(
        *GROUP, F.col("found.item").alias("term"), F.col("found.count").alias("count"))


def approx_sentiment_counts(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int = rules.SAMPLE_SEED) -> DataFrame:
    """Estimated train-split rows per dataset and sentiment group from a ``fraction`` sample.

    Cut points come from the labels of all rows: cuts of a sample may fall on a
    neighbouring label, which would move all its rows to another group. The
    relative error of a group of n rows is about 1 / sqrt(n * fraction).
    """
    sample = grouped(train_rows(spark, data_dir)).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(*GROUP, F.round(F.col("_n") / F.lit(fraction)).cast("bigint").alias("reviews"))


def table_column_summary(spark: SparkSession, data_dir: str,
                         table_names=("product_reviews", "hub_datasets", "events", "embeddings"),
                         approx: bool = False) -> DataFrame:
    """Profile of every column of each named table, one aggregation pass per table."""
    out = None
    for name in table_names:
        prof = column_summary(tables.read_any(spark, data_dir, name), approx=approx).select(
            F.lit(name).alias("table_name"), "column", "dtype", "non_null", "missing",
            "missing_pct", "unique_values")
        out = prof if out is None else out.unionByName(prof)
    return out
