"""Catalog reports and change-feed queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from shelfscope.plans import catalog_reports, catalog_reports_sql, feed, feed_sql
from tests.oracle import assert_matches_sql

CASES = [
    (catalog_reports.decision_summary, catalog_reports_sql.DECISION_SUMMARY_SQL),
    (catalog_reports.licence_counts, catalog_reports_sql.LICENCE_COUNTS_SQL),
    (catalog_reports.language_counts, catalog_reports_sql.LANGUAGE_COUNTS_SQL),
    (catalog_reports.task_category_counts, catalog_reports_sql.TASK_CATEGORY_COUNTS_SQL),
    (catalog_reports.tag_counts, catalog_reports_sql.TAG_COUNTS_SQL),
    (catalog_reports.author_summary, catalog_reports_sql.AUTHOR_SUMMARY_SQL),
    (catalog_reports.access_summary, catalog_reports_sql.ACCESS_SUMMARY_SQL),
    (catalog_reports.catalog_duplicate_ids, catalog_reports_sql.CATALOG_DUPLICATE_IDS_SQL),
    (catalog_reports.term_overlap, catalog_reports_sql.TERM_OVERLAP_SQL),
    (catalog_reports.catalog_card_keys, catalog_reports_sql.CATALOG_CARD_KEYS_SQL),
    (feed.catalog_apply_updates, feed_sql.CATALOG_APPLY_UPDATES_SQL),
    (feed.catalog_history, feed_sql.CATALOG_HISTORY_SQL),
    (feed.catalog_update_conflicts, feed_sql.CATALOG_UPDATE_CONFLICTS_SQL),
    (feed.update_out_of_order, feed_sql.UPDATE_OUT_OF_ORDER_SQL),
    (feed.download_growth, feed_sql.DOWNLOAD_GROWTH_SQL),
    (feed.shortlist_refresh, feed_sql.SHORTLIST_REFRESH_SQL),
    (feed.shortlist_diff, feed_sql.SHORTLIST_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir) >= 0
