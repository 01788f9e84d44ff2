"""Scoring, sentiment and text rules on small rows built here, odd values included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.labels import numeric_label
from shelfscope.functions.text import (card_field, clean_text, join_list, ngrams, parse_card,
                                       shorten_text, words)
from shelfscope.operators.profiling import (column_summary, column_widths, find_label_column,
                                            find_text_column)
from shelfscope.operators.scoring import normalize_catalog, score_catalog
from shelfscope.operators.search import first_hit_per_dataset
from shelfscope.operators.sentiment import with_sentiment

CATALOG = T.StructType([
    T.StructField("catalog_pos", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("downloads", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("gated", T.StringType()),
    T.StructField("card_data", T.StringType()),
])

MIT = json.dumps({"license": "mit"})

# (id, term, description, tags, downloads, likes, gated, card) -> category, keyword,
# relevance, quality, overall, decision. Made-up catalog rows for the test.
SCORING = [
    (("a/amazon-reviews", "amazon reviews", "x", ["t"], 999, 9, "false",
      json.dumps({"license": "mit", "language": "en", "task_categories": "tc"})),
     ("amazon product reviews", 105, 180.0, 75, 202.5, "strong candidate")),
    (("b/amazon-reviews", "amazon reviews", "x", ["t"], 99, 99, "false", MIT),
     ("amazon product reviews", 105, 175.0, 50, 190.0, "review manually")),
    (("c/shopee", "marketplace", None, None, None, None, "true", None),
     ("shopee / marketplace", 50, 50.0, 0, 50.0, "check access")),
    (("d/x", "shopping", None, None, 9, 0, "false", "{}"),
     ("general / needs review", 25, 45.0, 0, 45.0, "check licence")),
    (("e/x", "market research", "customer", None, 0, 0, "false", MIT),
     ("customer behaviour / support", 20, 20.0, 40, 32.0, "secondary")),
    (("f/x", "market research", None, None, 0, 0, "false",
      json.dumps({"license": "mit", "task_categories": "image-classification"})),
     ("image / visual search", 0, 0.0, 35, 10.5, "secondary")),
    (("g/x", "product sentiment", "audio video", None, 0, 0, "false", MIT),
     ("sentiment analysis", -15, -15.0, 40, -3.0, "low priority")),
    (("h/x", "market research", "operating preview", None, 100, 0, "false", MIT),
     ("general / needs review", 50, 90.09, 40, 102.09, "low priority")),
    (("i/amazon-reviews", "amazon reviews", None, None, 1584, 0, "false", MIT),
     ("amazon product reviews", 105, 169.0, 20, 175.0, "strong candidate")),
    (("j/amazon-reviews", "amazon reviews", None, None, 1582, 0, "false", MIT),
     ("amazon product reviews", 105, 168.99, 20, 174.99, "review manually")),
]


def test_scoring_rules(spark):
    rows = [(i, term, ident, desc, tags, d, l, g, card)
            for i, ((ident, term, desc, tags, d, l, g, card), _) in enumerate(SCORING)]
    flat = normalize_catalog(spark.createDataFrame(rows, CATALOG), keep=("catalog_pos", "term"))
    scored = {r.dataset_id: r for r in score_catalog(flat, F.col("term")).collect()}
    for (ident, *_), (category, keyword, relevance, quality, overall, decision) in SCORING:
        r = scored[ident]
        assert (r.category, r.keyword_score, r.metadata_quality_score, r.decision) == \
            (category, keyword, quality, decision), ident
        assert r.relevance_score == pytest.approx(relevance, abs=1e-9), ident
        assert r.overall_score == pytest.approx(overall, abs=1e-9), ident
    assert scored["c/shopee"].reason == ("access may be restricted; licence missing; "
                                         "matches product/e-commerce review focus")
    assert scored["g/x"].reason == "weak relevance or limited metadata"
    assert scored["c/shopee"].access == "gated" and scored["c/shopee"].downloads == 0


SENTIMENT = [
    (["1", "2", "3", "4", "5", None],
     ["negative", "negative", "neutral", "positive", "positive", "neutral"]),
    (["1", "5", "5", "5", "5"], ["negative", "positive", "positive", "positive", "positive"]),
    (["3", "3", "3"], ["positive"] * 3),
    (["0", "0", "0", "0", "1"], ["positive"] * 5),
    (["great", "bad", "3"], ["neutral", "neutral", "positive"]),
    (["BAD", "not good", "1 out of 5", "3 stars", None],
     ["negative", "positive", "positive", "neutral", "neutral"]),
    ([None, None], ["neutral", "neutral"]),
]


@pytest.mark.parametrize("labels,groups", SENTIMENT)
def test_sentiment_rules(spark, labels, groups):
    df = spark.createDataFrame(list(enumerate(labels)), "pos INT, label STRING")
    got = [r.sentiment_group for r in with_sentiment(df, "label").orderBy("pos").collect()]
    assert got == groups


def test_no_label_column_is_unknown(spark):
    df = spark.createDataFrame([(1, "text")], "pos INT, review STRING")
    assert [r.sentiment_group for r in with_sentiment(df, None).collect()] == ["unknown"]


def test_numeric_label_coercion(spark):
    # Odd spellings as they occur in label columns.
    values = ["4", " 4.0 ", "5 stars", "n/a", "1e1", "inf", "NaN", "", None, " 3\t", "4d", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "label STRING")
    got = [r.x for r in df.select(numeric_label("label").alias("x")).collect()]
    assert got == [4.0, 4.0, None, None, 10.0, None, None, None, None, 3.0, None, 0.5]


def _one(spark, expr, value, dtype="STRING"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first().out


def _pairs(c):
    return ngrams(words(c), 2)


def test_text_functions(spark):
    assert _one(spark, clean_text, "\t a\n\nb \r") == "a  b"
    assert _one(spark, clean_text, None) == ""
    assert _one(spark, shorten_text, "x" * 220) == "x" * 220
    assert _one(spark, shorten_text, "x" * 221) == "x" * 220 + "..."
    assert _one(spark, shorten_text, "x" * 219 + " y") == "x" * 219 + "..."
    assert _one(spark, join_list, None, "ARRAY<STRING>") == ""
    assert _one(spark, join_list, [], "ARRAY<STRING>") == ""
    assert _one(spark, join_list, ["a", None], "ARRAY<STRING>") == "a, None"
    assert _one(spark, join_list, [str(i) for i in range(9)], "ARRAY<STRING>") == \
        ", ".join(str(i) for i in range(8))
    assert _one(spark, words, "Don't café naïve mp3player") == ["don", "caf", "player"]
    assert _one(spark, _pairs, "Not good. The battery died") == ["good battery", "battery died"]
    assert _one(spark, _pairs, "battery") == []
    assert _one(spark, _pairs, "") == []


@pytest.mark.parametrize("card,expected", [
    ('{"license": "mit"}', "mit"),
    ('{"license": ["a", "b"]}', "a, b"),
    ('{"license": []}', ""),
    ('{"license": null}', ""),
    ('{"language": "en"}', ""),
    ('{"License": "mit"}', ""),
    ('{broken', ""),
    ("[]", ""),
    (None, ""),
])
def test_card_field(spark, card, expected):
    assert _one(spark, lambda c: card_field(parse_card(c), "license"), card) == expected


def test_column_summary_percent_and_nan(spark):
    df = spark.createDataFrame([(None,)] + [("x",)] * 31, "c STRING")
    row = column_summary(df).first()
    assert (row.non_null, row.missing, row.missing_pct) == (31, 1, 3.12)
    nums = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "c DOUBLE")
    row = column_summary(nums).first()
    assert (row.non_null, row.missing, row.unique_values) == (1, 2, 1)


def test_detected_columns(spark):
    df = spark.createDataFrame([("a", "b", 1, 2)], "comment STRING, review STRING, stars INT, rating INT")
    text = find_text_column(df)
    assert (text, find_label_column(df, text)) == ("review", "rating")


def test_column_widths(spark):
    short = {r.column_name: r.width for r in column_widths(spark.createDataFrame([("a",)], "id STRING")).collect()}
    wide = {r.column_name: r.width for r in column_widths(spark.createDataFrame([("y" * 60,)], "id STRING")).collect()}
    assert short == {"id": 4} and wide == {"id": 45}


def test_first_hit_keeps_earliest_term(spark):
    hits = spark.createDataFrame([(2, 1, "same/id", "amazon reviews"), (1, 5, "same/id", "product reviews")],
                                 "term_ord INT, hit_rank INT, dataset_id STRING, term STRING")
    assert [r.term for r in first_hit_per_dataset(hits).collect()] == ["product reviews"]


def test_sentiment_cuts_leave_texts_in_place(spark):
    from shelfscope.operators.sentiment import with_sentiment
    rows = spark.createDataFrame([("a", str(i % 5), "text") for i in range(50)], "dataset_id string, label string, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_sentiment(rows, "label", ["dataset_id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_reused_rows_are_computed_once(spark):
    from shelfscope.session import reuse
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = reuse(spark.range(1000).mapInPandas(count, "id long"))
    assert rows.where("id < 10").union(rows.where("id > 990")).count() == 19
    assert seen.value == 1000
