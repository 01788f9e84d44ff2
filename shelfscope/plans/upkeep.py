"""Keeps a stored shortlist current by looking only at the datasets that changed.

Stored beside the shortlist are the searched terms and each term's limited list of
hits. Changed datasets leave the lists and are searched and scored anew; all others
keep their rows. A full list that lost hits may have to take in datasets it never
held, so only such terms, and new or altered ones, are searched in the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators.changefeed import distinct_messages
from shelfscope.operators.scoring import SHORTLIST_COLUMNS
from shelfscope.operators.search import catalog_search, first_hit_per_dataset
from shelfscope.plans import feed, triage
from shelfscope.session import fresh_path, reuse
from shelfscope.sources import sinks, tables, versions

TERM = ["term_ord", "term", "hit_limit"]
PLACE = "struct(listing_order, dataset_id)"


def _search(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Each term's first hits in listing order."""
    hits = catalog_search(catalog.select("id", "listing_order"), terms, order_col="listing_order")
    return hits.select(*TERM, "listing_order", F.col("id").alias("dataset_id"))


def updated_hits(catalog: DataFrame, changed: DataFrame, terms: DataFrame, old_terms: DataFrame, old_hits: DataFrame) -> DataFrame:
    """The hits of a full search, from those before the datasets in ``changed`` (dataset_id) changed."""
    terms = terms.select(*TERM)
    kept = old_hits.join(changed, "dataset_id", "left_anti").join(terms, TERM, "left_semi")
    fresh = _search(catalog.join(changed.withColumnRenamed("dataset_id", "id"), "id", "left_semi"), terms)
    # A full list says nothing of what comes after its last hit.
    full = (old_hits.groupBy(*TERM).agg(F.count(F.lit(1)).alias("n"), F.max(F.expr(PLACE)).alias("known_until"))
            .where("n >= hit_limit").drop("n"))
    both = kept.select(*TERM, "listing_order", "dataset_id").unionByName(fresh).join(full, TERM, "left")
    both = reuse(both.withColumn("known", F.expr(f"coalesce({PLACE} <= known_until, true)")))
    known = both.where("known").groupBy(*TERM).agg(F.count(F.lit(1)).alias("n"))
    short = full.join(known, TERM, "left").where(F.coalesce("n", F.lit(0)) < F.col("hit_limit")).select(*TERM)
    again = reuse(short.join(terms, TERM, "left_semi").unionByName(terms.join(old_terms, TERM, "left_anti")))
    rank = F.row_number().over(Window.partitionBy("term_ord").orderBy("listing_order", "dataset_id"))
    hits = (both.join(again, TERM, "left_anti").withColumn("rank", rank).where("rank <= hit_limit")
            .select(*TERM, "listing_order", "dataset_id"))
    return hits.unionByName(_search(catalog, again)) if again.limit(1).count() else hits


def keep_shortlist(catalog: DataFrame, terms: DataFrame, store: str, changed: DataFrame | None = None) -> DataFrame:
    """Bring the shortlist stored in ``store`` up to date with ``catalog`` and return it.

    ``catalog`` has one row per id, with its ``listing_order``. ``changed`` names
    (dataset_id) every dataset that was added, altered or deleted since the last
    call; without it, or at the first call, everything is searched and scored.
    The former shortlist stays current until the new one is complete.
    """
    spark = catalog.sparkSession
    folder = versions.current(spark, store) if changed is not None else None
    if folder:
        changed = reuse(changed.select("dataset_id").distinct())
        old_terms, old_hits, old = (spark.read.parquet(f"{folder}/{name}") for name in ("terms", "hits", "shortlist"))
        hits = updated_hits(catalog, changed, terms, old_terms, old_hits)
    else:
        hits = _search(catalog, terms)
    hits = reuse(hits)
    rank = F.row_number().over(Window.partitionBy("term_ord").orderBy("listing_order", "dataset_id"))
    first = first_hit_per_dataset(hits.withColumn("hit_rank", rank)).select("dataset_id", "term_ord", "term", "hit_rank")
    if folder:
        # A score depends on the dataset and the term that found it.
        scored = old.drop("term_ord", "hit_rank").join(changed, "dataset_id", "left_anti")
        kept = scored.join(first.withColumnRenamed("term", "search_term"), ["dataset_id", "search_term"])
        first = first.join(kept.select("dataset_id"), "dataset_id", "left_anti")
    rows = triage.shortlist_rows(catalog.withColumnRenamed("id", "dataset_id").join(first, "dataset_id"))
    rows = rows.unionByName(kept) if folder else rows
    folder = sinks.publish_report({"terms": terms.select(*TERM), "hits": hits, "shortlist": rows}, store)
    return spark.read.parquet(f"{folder}/shortlist")


def shortlist_upkeep(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The snapshot's shortlist, stored and then brought up to date with the datasets that the change feed names."""
    store = store or fresh_path(spark, "shortlist")
    terms, updates = tables.search_terms(spark, data_dir), tables.updates(spark, data_dir)
    snapshot = tables.catalog(spark, data_dir)
    keep_shortlist(feed.as_catalog(feed.start_state(snapshot)), terms, store)
    state = reuse(feed.as_catalog(feed.current_catalog(snapshot, updates)))
    changed = distinct_messages(updates).select("dataset_id")
    return keep_shortlist(state, terms, store, changed).select(*SHORTLIST_COLUMNS)
