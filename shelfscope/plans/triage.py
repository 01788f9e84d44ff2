"""Catalog triage jobs: search, score, decide, deduplicate and rank.

Each public function takes a SparkSession and the folder holding the
tables and returns a DataFrame; the whole job is one lazy plan that Spark
runs when the result is written or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.operators.profiling import column_widths
from shelfscope.operators.scoring import (SHORTLIST_COLUMNS, normalize_catalog, rank_order,
                                          score_catalog)
from shelfscope.operators.search import catalog_search, first_hit_per_dataset
from shelfscope.sources import sinks, tables

HIT_COLUMNS = ("term_ord", "term", "hit_rank", "catalog_pos", "dataset_id")
_CATALOG_FIELDS = ("catalog_pos", "id", "description", "tags", "downloads", "likes",
                   "gated", "card_data")


# ---------------------------------------------------------------- search

def hits_of(catalog: DataFrame, terms: DataFrame, order_col: str = "catalog_pos") -> DataFrame:
    """Per-term limited hits carrying the catalog fields the scoring needs.

    ``order_col`` decides which matches come first (default: listing order).
    """
    fields = list(_CATALOG_FIELDS) + ([order_col] if order_col not in _CATALOG_FIELDS else [])
    found = catalog_search(catalog.select(*fields), terms, order_col=order_col)
    return found.withColumnRenamed("id", "dataset_id")


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term's hits before scoring or dedup: term_ord, term, hit_rank, catalog_pos, dataset_id."""
    hits = hits_of(tables.catalog(spark, data_dir), tables.search_terms(spark, data_dir))
    return hits.select(*HIT_COLUMNS)


def shortlist_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hit per dataset: earliest term, then earliest hit (not the best score)."""
    hits = search_hits(spark, data_dir)
    return first_hit_per_dataset(hits).select("dataset_id", "term_ord", "term", "hit_rank",
                                              "catalog_pos")


def score_hits(hits: DataFrame) -> DataFrame:
    """Normalize and score hits under their own term."""
    flat = normalize_catalog(hits.withColumnRenamed("dataset_id", "id"),
                             keep=("catalog_pos", "term_ord", "term", "hit_rank"))
    return score_catalog(flat, F.col("term")).withColumnRenamed("term", "search_term")


_SCORED_COLUMNS = ("term_ord", "hit_rank", "search_term", "dataset_id", "category", "use_case",
                   "downloads", "likes", "relevance_score", "metadata_quality_score",
                   "overall_score", "decision_rank", "decision", "reason", "access", "licence",
                   "language", "task_categories", "tags", "description")


def search_hits_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit scored and decided under its own term, with no dedup."""
    hits = hits_of(tables.catalog(spark, data_dir), tables.search_terms(spark, data_dir))
    return score_hits(hits).select(*_SCORED_COLUMNS)


# ------------------------------------------------------------- shortlist

def shortlist_of(catalog: DataFrame, terms: DataFrame, order_col: str = "catalog_pos") -> DataFrame:
    """Shortlist rows plus the ``term_ord`` and ``hit_rank`` they were kept under.

    Dedup runs before scoring: the surviving hit depends only on term and
    hit order, so the discarded duplicates are never scored.
    """
    return shortlist_rows(first_hit_per_dataset(hits_of(catalog, terms, order_col)))


def shortlist_rows(kept: DataFrame) -> DataFrame:
    """Scored shortlist rows of the hits kept, one per dataset."""
    return score_hits(kept).select(
        F.lit(rules.SOURCE_LABEL).alias("source"),
        *[c for c in SHORTLIST_COLUMNS if c != "source"], "term_ord", "hit_rank")


def shortlist_order() -> tuple:
    """Ranked order, with term and hit order breaking ties as they arrived."""
    return rank_order() + (F.col("term_ord").asc(), F.col("hit_rank").asc())


def dataset_shortlist(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole triage job: the ranked 20-column shortlist, one row per dataset.

    With ``output_dir`` the shortlist is also written there as CSV
    (``dataset_results``, ranked order, replacing earlier output) and as a
    report table (``report/shortlist``), and its row count is reported.
    """
    full = shortlist_of(tables.catalog(spark, data_dir), tables.search_terms(spark, data_dir))
    result = full.select(*SHORTLIST_COLUMNS)
    if output_dir is None:
        return result
    out = output_dir.rstrip("/")
    sinks.write_table(full, f"{out}/_shortlist_ranked")
    stored = spark.read.parquet(f"{out}/_shortlist_ranked")
    sinks.write_csv(stored, f"{out}/dataset_results", order_by=list(shortlist_order()),
                    single_file=True, columns=list(SHORTLIST_COLUMNS))
    sinks.write_report({"shortlist": stored.select(*SHORTLIST_COLUMNS)}, f"{out}/report")
    sinks.report_counts(spark, out, "dataset_shortlist", {"shortlist_rows": stored.count()})
    return stored.select(*SHORTLIST_COLUMNS)


def shortlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each shortlisted dataset in the written order."""
    full = shortlist_of(tables.catalog(spark, data_dir), tables.search_terms(spark, data_dir))
    # The shortlist holds at most one row per term hit, so ranking it in one
    # ordered partition stays bounded by the terms' hit limits.
    position = F.row_number().over(Window.orderBy(*shortlist_order())).cast("int")
    return full.select(position.alias("position"), "dataset_id", "decision_rank", "overall_score")


def shortlist_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width of each shortlist column (longest value or header, plus 2, capped)."""
    return column_widths(dataset_shortlist(spark, data_dir))


# ------------------------------------------------- whole-catalog scoring

def first_listing(catalog: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per dataset id: the row listed first (smallest catalog_pos).

    An aggregation with map-side partial minima, so repeated ids are
    collapsed before the shuffle.
    """
    others = [c for c in catalog.columns if c not in (id_col, "catalog_pos")]
    best = F.min_by(F.struct(*others), F.col("catalog_pos"))
    return (catalog.groupBy(id_col)
            .agg(F.min("catalog_pos").alias("catalog_pos"), best.alias("_row"))
            .select(id_col, "catalog_pos", "_row.*"))


def catalog_rows_scored(catalog: DataFrame) -> DataFrame:
    """Normalize and score catalog rows with an empty search term."""
    return score_catalog(normalize_catalog(catalog.select(*_CATALOG_FIELDS)))


def catalog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row flattened into the shortlist's text and count fields."""
    flat = normalize_catalog(tables.catalog(spark, data_dir))
    return flat.select("catalog_pos", "dataset_id", "downloads", "likes", "access", "description",
                       "tags", "licence", "language", "task_categories", "url")


def catalog_keyword_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed keyword weights of each catalog row (no search term)."""
    scored = catalog_rows_scored(tables.catalog(spark, data_dir))
    return scored.select("catalog_pos", "dataset_id", "keyword_score")


def catalog_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword and popularity relevance of each catalog row."""
    scored = catalog_rows_scored(tables.catalog(spark, data_dir))
    return scored.select("catalog_pos", "dataset_id", "relevance_score")


def catalog_metadata_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata completeness score of each catalog row."""
    scored = catalog_rows_scored(tables.catalog(spark, data_dir))
    return scored.select("catalog_pos", "dataset_id", "metadata_quality_score")


def catalog_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and suggested use case of each catalog row."""
    scored = catalog_rows_scored(tables.catalog(spark, data_dir))
    return scored.select("catalog_pos", "dataset_id", "category", "use_case")


def catalog_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, sort rank and explanation of each catalog row."""
    scored = catalog_rows_scored(tables.catalog(spark, data_dir))
    return scored.select("catalog_pos", "dataset_id", "overall_score", "decision",
                         "decision_rank", "reason")


TRIAGE_COLUMNS = ("dataset_id", "catalog_pos", "category", "use_case", "downloads", "likes",
                  "relevance_score", "metadata_quality_score", "overall_score", "decision_rank",
                  "decision", "reason", "access", "licence", "language", "task_categories",
                  "tags", "description")


def triage_catalog(catalog: DataFrame) -> DataFrame:
    """Score every distinct dataset of a catalog (first listing per id) without a term."""
    return catalog_rows_scored(first_listing(catalog)).select(*TRIAGE_COLUMNS)


def full_catalog_triage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Triage of the whole catalog, one row per distinct dataset id.

    With ``output_dir`` the result is written there as a table
    (``catalog_triage``) and returned from the written copy.
    """
    result = triage_catalog(tables.catalog(spark, data_dir))
    if output_dir is None:
        return result
    path = f"{output_dir.rstrip('/')}/catalog_triage"
    sinks.write_table(result, path)
    return spark.read.parquet(path)
