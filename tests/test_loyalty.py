"""Returning reviewers, rating periods and alternatives equal reference SQL or a search of all cuts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from shelfscope.plans import alternatives, loyalty, review_insights_sql
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(loyalty.reviewer_retention(spark, data_dir), review_insights_sql.REVIEWER_RETENTION_SQL, data_dir)
    assert_matches_sql(alternatives.dataset_alternatives(spark, data_dir), review_insights_sql.DATASET_ALTERNATIVES_SQL, data_dir)


def best_cuts(months: list[list[float]], cost: float) -> list[int]:
    """The cheapest of all ways to cut months of ratings into periods."""
    found = []
    for size in range(len(months)):
        for cuts in itertools.combinations(range(1, len(months)), size):
            parts = [sum(months[a:b], []) for a, b in zip([0, *cuts], [*cuts, len(months)])]
            found.append((round(sum(cost + sum((x - np.mean(p)) ** 2 for x in p) for p in parts), 5), size, [0, *cuts]))
    return min(found)[2]


def test_periods_are_the_cheapest_cuts():
    rng = np.random.default_rng(2)
    for cost in (0.0, 0.5, 2.0, 20.0):
        for _ in range(25):
            months = [rng.integers(1, 6, rng.integers(1, 6)).astype(float).tolist() for _ in range(rng.integers(1, 8))]
            sums = [np.array([f(np.array(m) - 3) for m in months], float) for f in (len, np.sum, lambda x: np.sum(x ** 2))]
            assert loyalty.steady_periods(*sums, cost) == best_cuts(months, cost)


def test_rating_periods_of_products(spark):
    # Made-up ratings: product a falls from 5 to 1 stars in March, one row has no stars.
    rows = [("a", f"2024-{m:02d}-03 00:00:00", 5 if m < 3 else 1) for m in (1, 2, 3, 5) for _ in range(20)]
    rows += [("b", "2024-02-29 23:59:59", 4), ("b", "2024-03-01 00:00:00", None), (None, "2024-01-01 00:00:00", 2)]
    reviews = spark.createDataFrame(rows, "product_id string, at string, stars int").selectExpr(
        "product_id", "to_timestamp(at) AS created_at", "stars")
    found = {(r.product_id, r.period): (str(r.first_month), str(r.last_month), r.reviews, r.avg_stars, r.change)
             for r in loyalty.rating_periods(reviews).collect()}
    assert found == {("a", 1): ("2024-01-01", "2024-02-01", 40, 5.0, None), ("a", 2): ("2024-03-01", "2024-05-01", 40, 1.0, -4.0),
                     ("b", 1): ("2024-02-01", "2024-02-01", 1, 4.0, None), (None, 1): ("2024-01-01", "2024-01-01", 1, 2.0, None)}
