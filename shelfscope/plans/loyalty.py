"""How reviewers and ratings change over time: who comes back, and when a product got better or worse."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.plans.loading import load_reviews

MONTH = "trunc(to_date(created_at), 'month')"
PERIODS = "product_id string, period int, first_month date, last_month date, reviews bigint, avg_stars double, change double"


def retention(reviews: DataFrame) -> DataFrame:
    """Per month of reviewers' first reviews and number of months later, how many of them wrote again.

    Reviewers' months are made distinct first, so a busy reviewer is a short list of months.
    Rows without a reviewer or a time are left out.
    """
    months = reviews.where("reviewer_id IS NOT NULL AND created_at IS NOT NULL").groupBy(
        "reviewer_id", F.expr(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("reviews"))
    written = months.groupBy("reviewer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("int")
    active = (written.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_reviewers")))
    new = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", new.alias("new_reviewers"), "active_reviewers",
                         (F.col("active_reviewers") / new).alias("share"))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new reviewers still write reviews in later months."""
    return retention(load_reviews(spark, data_dir).clean)


def steady_periods(n: np.ndarray, stars: np.ndarray, squares: np.ndarray, cost: float) -> list[int]:
    """Where to cut successive months so that the squared deviations from the periods' means, plus ``cost`` a period, are least.

    Returns the first month of each period. Among equal sums fewer periods win, then earlier ones.
    """
    sums = np.concatenate([np.zeros((3, 1)), np.cumsum([n, stars, squares], axis=1)], axis=1)
    months = len(n)
    best, periods, following = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for start in range(months - 1, -1, -1):
        held, total, square = sums[:, start + 1:] - sums[:, start:start + 1]
        whole = square - total ** 2 / held + cost + best[start + 1:]
        equal = np.flatnonzero(whole < whole.min() + 1e-6)
        end = int(equal[np.argmin(periods[start + 1:][equal])])
        best[start], periods[start], following[start] = whole[end], 1 + periods[start + 1 + end], start + 1 + end
    cuts = [0]
    while following[cuts[-1]] < months:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def rating_periods(reviews: DataFrame, cost: float = 20.0) -> DataFrame:
    """Each product's months with ratings, cut into periods of steady ratings.

    Reviews are summed by month in Spark; a product then is one row with its few
    months, whatever the number of its reviews. Rows without stars or time are left out.
    """
    # Stars are taken from the middle of the scale, which keeps sums of squares exact.
    stars = F.col("stars").cast("double") - 3
    months = reviews.where("stars IS NOT NULL AND created_at IS NOT NULL").groupBy(
        "product_id", F.expr(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("q"))
    months = months.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "s", "q"))).alias("m"))
    listed = months.select("product_id", *[F.col(f"m.{name}").alias(name) for name in ("month", "n", "s", "q")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for product, month, n, s, q in batch.itertuples(index=False):
                starts = steady_periods(n, s, q, cost)
                reviews, ends = np.add.reduceat(n, starts), [*starts[1:], len(n)]
                means = np.add.reduceat(s, starts) / reviews + 3
                out += [(product, i + 1, month[a], month[b - 1], int(reviews[i]), means[i], means[i] - means[i - 1] if i else None)
                        for i, (a, b) in enumerate(zip(starts, ends))]
            yield pd.DataFrame(out, columns=[field.split()[0] for field in PERIODS.split(", ")])

    return listed.mapInPandas(cut, PERIODS)


def product_rating_periods(spark: SparkSession, data_dir: str, cost: float = 20.0) -> DataFrame:
    """Periods of steady ratings of every product, with the change from one to the next."""
    return rating_periods(load_reviews(spark, data_dir).clean, cost)
