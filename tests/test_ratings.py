"""Adjusted ratings equal a direct solution of the least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfscope.plans.ratings import adjusted_ratings

SCHEMA = "product_id string, reviewer_id string, stars int"


def test_equals_direct_solution(spark):
    rng = random.Random(3)
    rows = [(f"p{min(int(rng.expovariate(0.2)), 30)}", rng.choice([None, "busy", *(f"r{i}" for i in range(40))]),
             rng.choice([None, 1, 2, 3, 4, 5, 5])) for _ in range(900)]
    rows += [(None, "busy", 1), ("single", None, 5), ("unrated", "r1", None)]
    rated = [r for r in rows if r[2] is not None]
    products = list(dict.fromkeys(r[0] for r in rated))
    reviewers = list(dict.fromkeys(r[1] for r in rated if r[1]))
    x = np.zeros((len(rated), len(products) + len(reviewers)))
    for i, (product, reviewer, _) in enumerate(rated):
        x[i, products.index(product)] = 1
        if reviewer:
            x[i, len(products) + reviewers.index(reviewer)] = 1
    stars = np.array([r[2] for r in rated], float)
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    found = {r.product_id: r for r in adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(products)
    for i, product in enumerate(products):
        own = stars[x[:, i] == 1]
        assert found[product].reviews == len(own) and found[product].avg_stars == pytest.approx(own.mean())
        assert found[product].adjusted_stars == pytest.approx(stars.mean() + effects[i], abs=1e-3)


def test_no_rated_review_gives_no_row(spark):
    assert adjusted_ratings(spark.createDataFrame([("p", "r", None)], SCHEMA)).count() == 0
