"""Exact quantiles found by value ranges, and long lists of search terms found by trigrams."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfscope.operators.search import catalog_search
from shelfscope.operators.sentiment import exact_quantiles, value_range


def test_quantiles_equal_sorting_for_continuous_and_repeated_labels(spark):
    rng = np.random.default_rng(3)
    groups = {
        "continuous": rng.normal(0, 50, 5_000), "stars": rng.integers(1, 6, 3_000).astype(float),
        "tiny": rng.random(500) * 1e-300, "mixed": np.concatenate([-np.exp(rng.normal(0, 80, 400)), [0.0] * 77, [1e308]]),
        "one": np.array([4.0]), "two": np.array([1.0, 2.0]), None: np.array([3.0, 3.0, 8.0]),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("stars", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    found = {r.k: (r.n, r.lo, r.hi) for r in exact_quantiles(df, ["k"], "v").collect()}
    assert set(found) == set(groups)
    for k, values in groups.items():
        assert found[k][0] == len(values)
        np.testing.assert_allclose(found[k][1:], np.quantile(values, [0.35, 0.65]), rtol=1e-12)
    everything = np.concatenate(list(groups.values()))
    row = exact_quantiles(df, [], "v").first()
    np.testing.assert_allclose([row.lo, row.hi], np.quantile(everything, [0.35, 0.65]), rtol=1e-12)
    assert exact_quantiles(df.where("v is null"), ["k"], "v").isEmpty()


def test_infinite_labels_have_a_range(spark):
    df = spark.createDataFrame([(float("-inf"),), (-1.0,), (0.0,), (1.0,), (float("inf"),)], "v double")
    ranges = [r[0] for r in df.orderBy("v").select(value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges)
    assert exact_quantiles(df, [], "v").first().n == 5


def test_a_dataset_with_many_labels_is_spread_over_ranges(spark):
    df = spark.range(200_000).select(F.rand(7).alias("v"))
    largest = df.groupBy(value_range(F.col("v"))).count().agg(F.max("count")).first()[0]
    assert largest < 1_000


def test_long_term_lists_find_what_comparing_every_id_finds(spark):
    rng = random.Random(5)
    parts = ["shop", "review", "a", "b2", "e-com", "Zürich", "data", "x", "toys", "日本語"]
    ids = ["".join(rng.choice(parts) + rng.choice(["/", "-", "_"]) for _ in range(3)) for _ in range(400)]
    ids += ids[:20] + ["", None, "ab"]
    words = ["shop", "rev", "iew", "a", "b2", "ZÜR", "om", "toys", "x", "none", "日本", "本語", "e-com_data"]
    terms = [(i, " ".join(rng.sample(words, rng.randint(1, 3))), rng.choice([3, 50, 2_000])) for i in range(300)]
    terms += [(300, " ", 9), (301, None, 9), (302, "x" * 80, 9)]
    catalog = spark.createDataFrame(list(enumerate(ids)), "catalog_pos long, id string")
    asked = spark.createDataFrame(terms, "term_ord long, term string, hit_limit int")
    indexed = catalog_search(catalog, asked, max_terms=10)
    assert "NestedLoop" not in indexed._jdf.queryExecution().executedPlan().toString()
    columns = ["term_ord", "hit_rank", "catalog_pos"]
    scanned = catalog_search(catalog, asked, max_terms=1_000).select(*columns).collect()
    assert len(scanned) > 1_000 and sorted(indexed.select(*columns).collect()) == sorted(scanned)
    expected = {(o, pos) for o, term, _ in terms for pos, name in enumerate(ids)
                if name is not None and term and term.split() and all(w in name.lower() for w in term.lower().split())}
    unlimited = catalog_search(catalog, asked.withColumn("hit_limit", F.lit(5_000)), max_terms=10)
    assert {(r.term_ord, r.catalog_pos) for r in unlimited.collect()} == expected
