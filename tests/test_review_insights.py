"""Combined review reports and the ranked search against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from shelfscope.operators.search import catalog_search


def test_search_in_slices_and_with_high_limits_finds_the_same(spark):
    catalog = spark.createDataFrame([(i, f"shop/{'red' if i % 3 else 'blue'}-{i}") for i in range(3000)],
                                    "catalog_pos long, id string")
    terms = spark.createDataFrame([(1, "red", 1500), (2, "blue", 5), (3, "Shop 7", 2000), (4, " ", 9)],
                                  "term_ord long, term string, hit_limit int")
    expected = {(o, rank, pos) for o, limit, keep in (
        (1, 1500, lambda i: i % 3), (2, 5, lambda i: not i % 3), (3, 2000, lambda i: "7" in str(i)))
        for rank, pos in enumerate([i for i in range(3000) if keep(i)][:limit], 1)}
    for most in (10_000, 1):
        hits = catalog_search(catalog, terms, max_terms=most).select("term_ord", "hit_rank", "catalog_pos")
        assert {tuple(r) for r in hits.collect()} == expected
