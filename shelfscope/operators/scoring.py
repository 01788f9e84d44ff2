"""Catalog normalization, classification, scoring and decisions.

Each rule is a column expression, so a whole catalog is scored in one
projection that Catalyst fuses into a single code-generated stage.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.text import (card_field, is_truthy_flag, join_list,
                                       parse_card, shorten_text)

NORMALIZED_FIELDS = ("downloads", "likes", "access", "description", "tags",
                     "licence", "language", "task_categories")


def access_of(gated: Column) -> Column:
    """'gated' when the raw gate flag is set, else 'public'."""
    return F.when(is_truthy_flag(gated), F.lit("gated")).otherwise(F.lit("public"))


def normalize_catalog(df: DataFrame, keep: tuple[str, ...] = ("catalog_pos",),
                      id_col: str = "id") -> DataFrame:
    """Flatten raw catalog rows into the shortlist's text and count fields.

    Adds ``dataset_id``, ``downloads`` and ``likes`` (missing as 0),
    ``access``, the cleaned and shortened ``description``, the joined
    ``tags``, the card fields ``licence``, ``language`` and
    ``task_categories`` and ``url``; keeps the columns named in ``keep``.
    """
    parsed = df.select(*keep, F.col(id_col).alias("dataset_id"), "downloads", "likes",
                       "gated", "description", "tags", parse_card("card_data").alias("_card"))
    return parsed.select(
        *keep,
        "dataset_id",
        F.coalesce("downloads", F.lit(0).cast("bigint")).alias("downloads"),
        F.coalesce("likes", F.lit(0).cast("bigint")).alias("likes"),
        access_of(F.col("gated")).alias("access"),
        shorten_text("description").alias("description"),
        join_list("tags").alias("tags"),
        card_field(F.col("_card"), "license").alias("licence"),
        card_field(F.col("_card"), "language").alias("language"),
        card_field(F.col("_card"), "task_categories").alias("task_categories"),
        F.concat(F.lit(rules.URL_PREFIX), F.col("dataset_id")).alias("url"),
    )


def match_text(*parts: Column) -> Column:
    """Lowercased join of the parts by single spaces."""
    return F.lower(F.concat_ws(" ", *parts))


def keyword_score(text: Column, weights=rules.KEYWORD_WEIGHTS) -> Column:
    """Sum of the weights of keywords found as substrings; each counts once."""
    terms = [F.when(text.contains(k), F.lit(w)).otherwise(F.lit(0)) for k, w in weights]
    return reduce(add, terms).cast("int")


def category_of(text: Column, category_rules=rules.CATEGORY_RULES,
                fallback: str = rules.FALLBACK_CATEGORY) -> Column:
    """First category whose rule holds for the text."""
    expr = None
    for category, all_of in category_rules:
        cond = reduce(lambda a, b: a & b,
                      [reduce(lambda x, y: x | y, [text.contains(s) for s in any_of])
                       for any_of in all_of])
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def use_case_of(category: Column, use_cases=rules.USE_CASES,
                fallback: str = rules.FALLBACK_USE_CASE) -> Column:
    """Suggested use case of a category."""
    lookup = F.create_map(*[F.lit(x) for pair in use_cases for x in pair])
    return F.coalesce(F.try_element_at(lookup, category), F.lit(fallback))


def relevance_score(keywords: Column, downloads: Column, likes: Column) -> Column:
    """Keyword score plus popularity, rounded to 2 places."""
    popularity = (F.log10(downloads + F.lit(1)) * F.lit(rules.DOWNLOAD_WEIGHT)
                  + F.log10(likes + F.lit(1)) * F.lit(rules.LIKE_WEIGHT))
    return F.round(keywords.cast("double") + popularity, 2)


def metadata_quality(fields: dict[str, Column], points=rules.QUALITY_POINTS) -> Column:
    """Points for each non-empty normalized field."""
    terms = [F.when(fields[name] != F.lit(""), F.lit(p)).otherwise(F.lit(0)) for name, p in points]
    return reduce(add, terms).cast("int")


def overall_score(relevance: Column, quality: Column) -> Column:
    return F.round(relevance + quality.cast("double") * F.lit(rules.QUALITY_FACTOR), 2)


def _has_any(c: Column, markers) -> Column:
    return reduce(lambda a, b: a | b, [c.contains(m) for m in markers])


def decision_of(category: Column, overall: Column, downloads: Column,
                licence: Column, access: Column) -> Column:
    """Verdict: first rule that holds, in the order below."""
    return (F.when(access == F.lit("gated"), F.lit("check access"))
            .when(licence == F.lit(""), F.lit("check licence"))
            .when((overall >= F.lit(rules.STRONG_SCORE))
                  & (downloads >= F.lit(rules.MEANINGFUL_DOWNLOADS)), F.lit("strong candidate"))
            .when(_has_any(category, rules.FOCUS_MARKERS), F.lit("review manually"))
            .when(_has_any(category, rules.SECONDARY_MARKERS), F.lit("secondary"))
            .otherwise(F.lit("low priority")))


def decision_rank_of(decision: Column, ranks=rules.DECISION_RANKS) -> Column:
    lookup = F.create_map(*[F.lit(x) for pair in ranks for x in pair])
    return F.coalesce(F.try_element_at(lookup, decision),
                      F.lit(rules.UNKNOWN_DECISION_RANK)).cast("int")


def reason_of(category: Column, overall: Column, downloads: Column,
              licence: Column, access: Column) -> Column:
    """Every explanation that holds, joined by '; ', or the fallback."""
    parts = [
        F.when(access == F.lit("gated"), F.lit(rules.REASON_GATED)),
        F.when(licence == F.lit(""), F.lit(rules.REASON_NO_LICENCE)),
        F.when(_has_any(category, rules.FOCUS_MARKERS), F.lit(rules.REASON_FOCUS)),
        F.when(downloads >= F.lit(rules.MEANINGFUL_DOWNLOADS), F.lit(rules.REASON_DOWNLOADS)),
        F.when(overall >= F.lit(rules.STRONG_SCORE), F.lit(rules.REASON_HIGH_SCORE)),
    ]
    joined = F.concat_ws(rules.REASON_SEPARATOR, *parts)
    return F.when(joined == F.lit(""), F.lit(rules.REASON_FALLBACK)).otherwise(joined)


def score_catalog(df: DataFrame, term: Column | None = None) -> DataFrame:
    """Add category, use case, scores, decision, rank and reason to normalized rows.

    ``term`` is the search term that found each row; it is part of the
    matched text (None means no term, i.e. an empty one).
    """
    term = F.coalesce(term, F.lit("")) if term is not None else F.lit("")
    base = [F.col("dataset_id"), term, F.col("description"), F.col("tags")]
    scored = (df
              .withColumn("keyword_score", keyword_score(match_text(*base)))
              .withColumn("category", category_of(match_text(*base, F.col("task_categories")))))
    scored = scored.withColumn(
        "relevance_score", relevance_score(F.col("keyword_score"), F.col("downloads"), F.col("likes")))
    scored = scored.withColumn(
        "metadata_quality_score",
        metadata_quality({n: F.col(n) for n in ("description", "licence", "language",
                                                 "task_categories", "tags")}))
    scored = scored.withColumn(
        "overall_score", overall_score(F.col("relevance_score"), F.col("metadata_quality_score")))
    args = (F.col("category"), F.col("overall_score"), F.col("downloads"),
            F.col("licence"), F.col("access"))
    return (scored
            .withColumn("use_case", use_case_of(F.col("category")))
            .withColumn("decision", decision_of(*args))
            .withColumn("decision_rank", decision_rank_of(F.col("decision")))
            .withColumn("reason", reason_of(*args)))


SHORTLIST_COLUMNS = (
    "source", "search_term", "dataset_id", "category", "use_case", "downloads", "likes",
    "relevance_score", "metadata_quality_score", "overall_score", "decision_rank", "decision",
    "reason", "access", "licence", "language", "task_categories", "tags", "description", "url",
)

def rank_order() -> tuple[Column, ...]:
    """Shortlist order: best decision first, then higher scores and downloads."""
    return (F.col("decision_rank").asc(), F.col("overall_score").desc(),
            F.col("relevance_score").desc(), F.col("downloads").desc())
