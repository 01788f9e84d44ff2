"""Label column functions: numeric coercion and the sentiment rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.text import strip_ws

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction) and an optional exponent. Suffixes such as 'd', 'f' or
# ' stars' and digit separators are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_label(c: Column | str) -> Column:
    """The label as a DOUBLE when its trimmed text is a finite decimal number, else NULL."""
    text = strip_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def text_sentiment(label: Column,
                   positive: str = rules.POSITIVE_LABEL_PATTERN,
                   negative: str = rules.NEGATIVE_LABEL_PATTERN) -> Column:
    """Sentiment of a label by pattern: positive tested first, null is neutral."""
    text = F.lower(label.cast("string"))
    return (F.when(text.rlike(positive), F.lit("positive"))
            .when(text.rlike(negative), F.lit("negative"))
            .otherwise(F.lit("neutral")))


def numeric_sentiment(value: Column, lo: Column, hi: Column) -> Column:
    """Sentiment of a numeric label against the two cut points.

    At or above ``hi`` is positive (tested first, so equal cuts are
    positive), else at or below ``lo`` negative, else neutral; a missing
    number is neutral.
    """
    return (F.when(value >= hi, F.lit("positive"))
            .when(value <= lo, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_group(label: Column, value: Column, numeric_labels: Column,
                    lo: Column, hi: Column) -> Column:
    """Pick the numeric rule when the table (or dataset) has any numeric label."""
    return (F.when(F.coalesce(numeric_labels, F.lit(0)) > 0, numeric_sentiment(value, lo, hi))
            .otherwise(text_sentiment(label)))
