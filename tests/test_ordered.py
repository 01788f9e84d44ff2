"""Chunked per-key ordering equals a plain window per key, hot keys included."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.operators.ordered import max_before, number_in_order


def _rows():
    rng = random.Random(7)
    rows = []
    # One key holds most rows, so it spans several chunks; others are small.
    for i in range(600):
        rows.append(("hot", i * 3 + rng.randint(0, 2), i, rng.choice([None, rng.randint(0, 10_000)])))
    for k in range(30):
        for i in range(rng.randint(1, 5)):
            rows.append((f"k{k:02d}", rng.randint(0, 50), i, rng.choice([None, rng.randint(0, 100)])))
    rows.append((None, 1, 0, 5))
    rows.append((None, 2, 1, None))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "key string, t long, seq long, v long")


def _collect(df, cols):
    return (df.select(*cols).toPandas().sort_values(["key", "t", "seq"], na_position="first")
            .reset_index(drop=True))


def test_number_in_order_matches_window(spark):
    df = _frame(spark)
    for chunks in (1, 4, 13):
        got = number_in_order(df, "key", ["t", "seq"], position="pos", next_of="v", next_as="nxt",
                              chunks=chunks)
        w = Window.partitionBy("key").orderBy("t", "seq")
        want = df.select("*", F.row_number().over(w).alias("pos"), F.lead("v").over(w).alias("nxt"))
        cols = ["key", "t", "seq", "v", "pos", "nxt"]
        pd.testing.assert_frame_equal(_collect(got, cols), _collect(want, cols), check_dtype=False)


def test_number_in_order_next_of_order_column(spark):
    df = _frame(spark)
    got = number_in_order(df, "key", ["t", "seq"], position="pos", next_of="t", next_as="next_t", chunks=5)
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select("*", F.row_number().over(w).alias("pos"), F.lead("t").over(w).alias("next_t"))
    cols = ["key", "t", "seq", "pos", "next_t"]
    pd.testing.assert_frame_equal(_collect(got, cols), _collect(want, cols), check_dtype=False)


def test_max_before_matches_window(spark):
    df = _frame(spark)
    for chunks in (1, 6):
        got = max_before(df, "key", ["t", "seq"], "v", out="prior", chunks=chunks)
        w = Window.partitionBy("key").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("*", F.max("v").over(w).alias("prior"))
        cols = ["key", "t", "seq", "v", "prior"]
        pd.testing.assert_frame_equal(_collect(got, cols), _collect(want, cols), check_dtype=False)


def test_hot_key_spans_several_chunks(spark):
    from shelfscope.operators.ordered import chunked
    spread = (chunked(_frame(spark), "key", ["t", "seq"], chunks=8)
              .where(F.col("key") == "hot").select("_chunk").distinct().count())
    assert spread > 1


def test_without_checkpoint_folder_results_are_the_same(spark, monkeypatch):
    from shelfscope import session
    monkeypatch.setattr(session, "has_checkpoint_dir", lambda _spark: False)
    df = _frame(spark)
    got = number_in_order(df, "key", ["t", "seq"], position="pos", next_of="v", next_as="nxt", chunks=4)
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select("*", F.row_number().over(w).alias("pos"), F.lead("v").over(w).alias("nxt"))
    cols = ["key", "t", "seq", "v", "pos", "nxt"]
    pd.testing.assert_frame_equal(_collect(got, cols), _collect(want, cols), check_dtype=False)
