"""Triage queries agree with their reference SQL on the catalog tables."""

from __future__ import annotations

import pytest

from shelfscope.plans import triage, triage_sql
from tests.oracle import assert_matches_sql

CASES = [
    (triage.search_hits, triage_sql.SEARCH_HITS_SQL),
    (triage.shortlist_dedup_first, triage_sql.SHORTLIST_DEDUP_FIRST_SQL),
    (triage.search_hits_scored, triage_sql.SEARCH_HITS_SCORED_SQL),
    (triage.dataset_shortlist, triage_sql.DATASET_SHORTLIST_SQL),
    (triage.shortlist_ranking, triage_sql.SHORTLIST_RANKING_SQL),
    (triage.catalog_normalized, triage_sql.CATALOG_NORMALIZED_SQL),
    (triage.catalog_keyword_score, triage_sql.CATALOG_KEYWORD_SCORE_SQL),
    (triage.catalog_relevance, triage_sql.CATALOG_RELEVANCE_SQL),
    (triage.catalog_metadata_quality, triage_sql.CATALOG_METADATA_QUALITY_SQL),
    (triage.catalog_category, triage_sql.CATALOG_CATEGORY_SQL),
    (triage.catalog_decision, triage_sql.CATALOG_DECISION_SQL),
    (triage.full_catalog_triage, triage_sql.FULL_CATALOG_TRIAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    rows = assert_matches_sql(query(spark, data_dir), sql, data_dir)
    assert rows > 0
