"""Sentiment groups from label columns.

A table (or each dataset of a table) is in numeric mode when any of its
labels reads as a number; then labels at or above the 0.65 quantile are
positive and labels at or below the 0.35 quantile negative. Otherwise
labels are matched against word patterns. Without a label column every
row is 'unknown'.

Exact quantiles are found by narrowing. Rows are first collapsed to (key,
value, count) with map-side partial aggregation, and these counts are added up
per value range. The ranges that hold the wanted ranks follow from a running sum
over each key's ranges; only the values inside them are sorted. No task sees all
distinct values of a key, however many labels a dataset has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.labels import numeric_label, sentiment_group
from shelfscope.session import reuse

CUT_COLUMNS = ("numeric_labels", "lo", "hi")
# Cut tables of up to this many keys, about 60 MB, are sent to every task.
MAX_BROADCAST_KEYS = 1_000_000


def value_range(value: Column) -> Column:
    """The number of a value's range: 256 ranges for each doubling, ascending with the value."""
    scaled = (F.log2(F.abs(value)) + F.lit(1_100)) * F.lit(256)
    return F.when(value == 0, F.lit(0)).otherwise(F.floor(F.signum(value) * scaled)).cast("long")


def _holds(rank: Column) -> Column:
    return (F.col("_start") <= rank) & (rank < F.col("_end"))


def _interpolate(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation from a to b, computed from the nearer end."""
    diff = b - a
    return F.when(t >= F.lit(0.5), b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: tuple[float, ...] = (rules.LOWER_QUANTILE, rules.UPPER_QUANTILE),
                    names: tuple[str, ...] = ("lo", "hi")) -> DataFrame:
    """Per key: ``n`` non-null values and their linearly interpolated quantiles.

    Keys with no non-null value are absent. With no keys the result has one
    row (or none when every value is null).
    """
    key_cols = list(keys) or ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    counts = (base.where(F.col(value).isNotNull())
              .groupBy(*key_cols, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_range", value_range(F.col(value).cast("double"))))
    aggs, wanted = [F.max("_n").alias("n")], F.lit(False)
    for q, name in zip(quantiles, names):
        h = (F.col("_n") - F.lit(1)).cast("double") * F.lit(q)
        i = F.floor(h)
        nxt = F.least(i + F.lit(1), F.col("_n") - F.lit(1))
        wanted = wanted | _holds(i) | _holds(nxt)
        aggs += [F.max(F.when(_holds(i), F.col(value))).alias(f"_{name}_a"),
                 F.max(F.when(_holds(nxt), F.col(value))).alias(f"_{name}_b"),
                 F.max(h - i).alias(f"_{name}_t")]

    def running(of: str, partition: list[str], order: str) -> Column:
        return F.sum(of).over(Window.partitionBy(*partition).orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    ranges = (counts.groupBy(*key_cols, "_range").agg(F.sum("_c").alias("_rows"))
              .withColumn("_n", F.sum("_rows").over(Window.partitionBy(*key_cols)))
              .withColumn("_end", running("_rows", key_cols, "_range"))
              .withColumn("_start", F.col("_end") - F.col("_rows")).where(wanted)
              .select(*[F.col(k).alias(f"_of_{k}") for k in key_cols], F.col("_range").alias("_in"),
                      F.col("_start").alias("_before"), "_n"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in key_cols])
    ranked = (counts.join(ranges, same & (F.col("_range") == F.col("_in")))
              .withColumn("_end", F.col("_before") + running("_c", [*key_cols, "_range"], value))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    out = ranked.groupBy(*key_cols).agg(*aggs)
    out = out.select(*key_cols, "n", *[
        _interpolate(F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_t")).alias(name)
        for name in names])
    return out if keys else out.drop("_all")


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     quantiles: tuple[float, ...] = (rules.LOWER_QUANTILE, rules.UPPER_QUANTILE),
                     names: tuple[str, ...] = ("lo", "hi"), accuracy: int = 10_000) -> DataFrame:
    """Like :func:`exact_quantiles` but with bounded-memory sketches.

    ``percentile_approx`` keeps a fixed-size summary per key, so a key with
    billions of distinct values costs no more than one with ten; the rank
    error is at most 1/accuracy of the key's count.
    """
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), pct.alias("_q")))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def label_cuts(df: DataFrame, label: str, keys: list[str], approx: bool = False) -> DataFrame:
    """Per key: numeric_labels, lo and hi of the labels that read as numbers."""
    valued = df.select(*keys, numeric_label(label).alias("_num"))
    cuts = (approx_quantiles if approx else exact_quantiles)(valued, keys, "_num")
    return cuts.withColumnRenamed("n", "numeric_labels")


def with_sentiment(df: DataFrame, label: str | None, keys: list[str] | None = None,
                   out: str = "sentiment_group", approx: bool = False) -> DataFrame:
    """Add the sentiment group of every row, deciding the mode per key.

    ``keys`` (e.g. ``["dataset_id"]``) computes cut points separately for
    each key. The per-key cut table is computed first and counted: up to
    ``MAX_BROADCAST_KEYS`` keys it is broadcast, so that the rows and their texts
    stay where they are; beyond that the join shuffles and splits skewed keys. With no keys the
    whole table shares one mode and its cut points are read as constants.
    """
    if label is None:
        return df.withColumn(out, F.lit("unknown"))
    keys = list(keys or [])
    cuts = label_cuts(df, label, keys, approx)
    lab = F.col(f"`{label}`")
    if not keys:
        row = cuts.first()
        n, lo, hi = (row["numeric_labels"], row["lo"], row["hi"]) if row else (0, None, None)
        group = sentiment_group(lab, numeric_label(lab), F.lit(n),
                                F.lit(lo).cast("double"), F.lit(hi).cast("double"))
        return df.withColumn(out, group)
    cuts = reuse(cuts)
    if cuts.count() <= MAX_BROADCAST_KEYS:
        cuts = F.broadcast(cuts)
    joined = df.join(cuts, keys, "left")
    group = sentiment_group(lab, numeric_label(lab), F.col("numeric_labels"), F.col("lo"), F.col("hi"))
    return joined.withColumn(out, group).drop(*CUT_COLUMNS)


def label_mode(numeric_labels: Column) -> Column:
    return F.when(F.coalesce(numeric_labels, F.lit(0)) > 0, F.lit("numeric")).otherwise(F.lit("text"))
