"""Catalog change-feed jobs: current state, history, feed checks and refreshed shortlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.changefeed import (apply_changes, distinct_messages, latest_change,
                                             version_history)
from shelfscope.operators.ordered import max_before
from shelfscope.plans import triage
from shelfscope.sources import sinks, tables
from shelfscope.sources.buckets import merge_by_bucket


def start_state(catalog: DataFrame) -> DataFrame:
    """The snapshot as a start state: first listing per id, keyed by dataset_id."""
    return triage.first_listing(catalog).withColumnRenamed("id", "dataset_id")


def current_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The snapshot with the whole change feed applied."""
    return apply_changes(start_state(catalog), latest_change(distinct_messages(updates)))


def catalog_apply_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current state of every dataset after merging the change feed into the snapshot.

    With ``output_dir`` the state is merged into the stored table ``catalog``:
    only hash buckets with changed datasets are rewritten, and a rerun over the
    same feed rewrites none. ``progress`` keeps the latest applied changed_at.
    """
    updates = tables.updates(spark, data_dir)
    state = current_catalog(tables.catalog(spark, data_dir), updates)
    if output_dir is None:
        return state
    out = output_dir.rstrip("/")
    stored = merge_by_bucket(spark, state, f"{out}/catalog", "dataset_id")
    sinks.write_table(updates.agg(F.max("changed_at").alias("applied_until")), f"{out}/progress")
    return stored


def catalog_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of every dataset with its validity interval.

    With ``output_dir`` the history is merged into the stored table ``history``;
    a rerun with more updates, late ones included, closes the versions that the
    new changes follow and rewrites only the hash buckets of those datasets.
    """
    start = start_state(tables.catalog(spark, data_dir))
    hist = version_history(start, distinct_messages(tables.updates(spark, data_dir)))
    if output_dir is None:
        return hist
    return merge_by_bucket(spark, hist, f"{output_dir.rstrip('/')}/history", "dataset_id")


def catalog_update_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets with several distinct changes at the same instant."""
    m = distinct_messages(tables.updates(spark, data_dir))
    return (m.groupBy("dataset_id", "changed_at").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sort_array(F.collect_set("op")).alias("ops"),
        F.max("update_id").alias("winner_update_id"))
        .where(F.col("updates") > 1))


def update_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each dataset's changes arrive out of event order, and by how much."""
    m = distinct_messages(tables.updates(spark, data_dir)).select(
        "dataset_id", "arrived_at", "update_id", "changed_at")
    # Latest change time among the dataset's earlier arrivals, computed in
    # balanced chunks so a dataset with very many messages is split.
    seen = max_before(m, "dataset_id", ["arrived_at", "update_id"], "changed_at", out="_prior")
    back_us = F.unix_micros("_prior") - F.unix_micros("changed_at")
    flagged = seen.select("dataset_id", F.when(back_us > 0, back_us).alias("_back"))
    return flagged.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_back").alias("out_of_order"),
        (F.coalesce(F.max("_back"), F.lit(0)) / F.lit(1_000_000.0)).alias("max_backstep_seconds"))


def download_growth(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` datasets whose downloads grew most from the snapshot to the latest report."""
    start = start_state(tables.catalog(spark, data_dir)).select(
        "dataset_id", F.coalesce("downloads", F.lit(0)).alias("baseline_downloads"))
    m = distinct_messages(tables.updates(spark, data_dir))
    latest = (m.where((F.col("op") == "upsert") & F.col("downloads").isNotNull())
              .groupBy("dataset_id")
              .agg(F.max(F.struct("changed_at", "update_id", "downloads")).alias("_l"))
              .select("dataset_id", F.col("_l.downloads").alias("latest_downloads")))
    grown = (latest.join(start, "dataset_id", "left")
             .select("dataset_id", F.coalesce("baseline_downloads", F.lit(0)).alias("baseline_downloads"),
                     "latest_downloads")
             .withColumn("growth", F.col("latest_downloads") - F.col("baseline_downloads")))
    return grown.orderBy(F.col("growth").desc(), "dataset_id").limit(k)


def as_catalog(state: DataFrame) -> DataFrame:
    """A current-state table in catalog shape for searching.

    Datasets new to the snapshot have no position; they sort after every
    listed one, among themselves by id, through the ``listing_order`` key.
    """
    order = F.struct(F.col("catalog_pos").isNull().alias("new"), F.col("catalog_pos").alias("pos"))
    return state.withColumnRenamed("dataset_id", "id").withColumn("listing_order", order)


def refreshed_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    current = as_catalog(current_catalog(tables.catalog(spark, data_dir),
                                         tables.updates(spark, data_dir)))
    return triage.shortlist_of(current, tables.search_terms(spark, data_dir), order_col="listing_order")


def shortlist_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The shortlist recomputed on the catalog with the change feed applied.

    With ``output_dir`` the stored shortlist (``shortlist``) is updated:
    rows are laid out in hash buckets of dataset_id and only buckets whose
    content changed are rewritten; deleted datasets disappear with them.
    """
    fresh = refreshed_shortlist(spark, data_dir).select(*triage.SHORTLIST_COLUMNS)
    if output_dir is None:
        return fresh
    return merge_by_bucket(spark, fresh, f"{output_dir.rstrip('/')}/shortlist", "dataset_id")


def shortlist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change feed changes in the shortlist, per dataset."""
    before = triage.dataset_shortlist(spark, data_dir).select(
        "dataset_id", F.col("decision").alias("old_decision"),
        F.col("overall_score").alias("old_overall_score"))
    after = refreshed_shortlist(spark, data_dir).select(
        "dataset_id", F.col("decision").alias("new_decision"),
        F.col("overall_score").alias("new_overall_score"))
    both = before.join(after, "dataset_id", "full")
    change = (F.when(F.col("old_decision").isNull(), F.lit("added"))
              .when(F.col("new_decision").isNull(), F.lit("dropped"))
              .when(F.col("old_decision") != F.col("new_decision"), F.lit("decision"))
              .when(F.col("old_overall_score") != F.col("new_overall_score"), F.lit("score")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("dataset_id", "change", "old_decision", "new_decision",
                    "old_overall_score", "new_overall_score"))
