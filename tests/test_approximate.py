"""Approximate queries stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from shelfscope.plans import approximate, catalog_reports, review_reports, triage
from shelfscope.sources import tables


def test_approx_label_cuts_rank_error(spark, sf001):
    approx = review_reports.approx_label_cuts(spark, sf001).toPandas().set_index("dataset_id")
    exact = review_reports.review_label_cuts(spark, sf001).toPandas().set_index("dataset_id")
    assert (approx["numeric_labels"] == exact["numeric_labels"]).all()
    assert (approx["mode"] == exact["mode"]).all()
    from shelfscope.functions.labels import numeric_label
    vals = (tables.reviews(spark, sf001).select("dataset_id", numeric_label(F.col("label")).alias("x"))
            .where(F.col("x").isNotNull()).toPandas())
    for ds, grp in vals.groupby("dataset_id"):
        xs = sorted(grp.x)
        n = len(xs)
        for q, col in ((0.35, "lo"), (0.65, "hi")):
            v = approx.loc[ds, col]
            lo_rank = sum(1 for x in xs if x < v)
            hi_rank = sum(1 for x in xs if x <= v)
            target = q * (n - 1)
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n


def test_approx_distinct_reviewers(spark, sf001):
    got = review_reports.approx_distinct_reviewers(spark, sf001).toPandas().set_index("dataset_id")
    r = tables.reviews(spark, sf001).toPandas()
    for ds, grp in r.groupby("dataset_id"):
        assert got.loc[ds, "rows"] == len(grp)
        for col, name in (("reviewer_id", "reviewers"), ("product_id", "products")):
            exact = grp[col].dropna().nunique()
            assert abs(got.loc[ds, name] - exact) <= max(0.05 * exact, 1)


def test_approx_download_percentiles(spark, sf001):
    got = catalog_reports.approx_download_percentiles(spark, sf001).toPandas().set_index("category")
    t = triage.triage_catalog(tables.catalog(spark, sf001)).toPandas()
    for cat, grp in t.groupby("category"):
        xs = sorted(grp.downloads)
        n = len(xs)
        assert got.loc[cat, "datasets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[cat, col]
            below = sum(1 for x in xs if x < v)
            upto = sum(1 for x in xs if x <= v)
            assert below - 0.01 * n - 1 <= q * n <= upto + 0.01 * n + 1


def test_approx_sentiment_counts_full_fraction_is_exact(spark, sf001):
    got = approximate.approx_sentiment_counts(spark, sf001, fraction=1.0).toPandas()
    exact = review_reports.dataset_sentiment_counts(spark, sf001).toPandas()
    merged = got.merge(exact, on=["dataset_id", "sentiment_group"], how="outer")
    assert (merged["reviews"] == merged["count"]).all()


def test_approx_sentiment_counts_keep_labels_near_a_cut_in_their_group(spark, out_dir):
    # 35.1% of the labels are 1: a sample would often put the lower cut on 2.
    label = F.when(F.col("id") % 1000 < 351, 1).when(F.col("id") % 1000 < 640, 2).otherwise(4).cast("string")
    empty = spark.createDataFrame([], tables.PRODUCT_REVIEWS)
    rows = spark.range(60_000).select(F.col("id").alias("review_id"), F.lit("a/b").alias("dataset_id"),
                                      F.lit("train").alias("split"), label.alias("label"))
    empty.unionByName(rows, allowMissingColumns=True).write.parquet(f"{out_dir}/product_reviews.parquet")
    exact = {r.sentiment_group: r["count"] for r in review_reports.dataset_sentiment_counts(spark, out_dir).collect()}
    assert min(exact.values()) >= 10_000
    for seed in range(5):
        found = approximate.approx_sentiment_counts(spark, out_dir, seed=seed).collect()
        assert {r.sentiment_group for r in found} == set(exact)
        assert all(abs(r.reviews - exact[r.sentiment_group]) <= 0.1 * exact[r.sentiment_group] for r in found)


def test_table_column_summary_matches_pandas(spark, odd):
    got = approximate.table_column_summary(spark, odd, ("hub_datasets", "events")).toPandas()
    for name in ("hub_datasets", "events"):
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        rows = got[got.table_name == name].set_index("column")
        assert list(rows.index) == list(pdf.columns)
        for col in pdf.columns:
            s = pdf[col]
            missing = int(s.isna().sum())
            assert rows.loc[col, "missing"] == missing
            assert rows.loc[col, "non_null"] == len(s) - missing
            hashable = s.dropna().map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
            assert rows.loc[col, "unique_values"] == hashable.nunique()
            expect = round(missing / len(s) * 100, 2) if len(s) else 0.0
            assert math.isclose(rows.loc[col, "missing_pct"], expect, abs_tol=1e-9)
