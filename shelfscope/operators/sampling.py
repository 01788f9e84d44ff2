"""Seeded, exact-size samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.sources.versions import summaries_by_file


def sample_key(key: str, seed: int = rules.SAMPLE_SEED):
    """Lowercase hex MD5 of '<seed>:<key as decimal text>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def seeded_sample(df: DataFrame, key: str = "review_id", seed: int = rules.SAMPLE_SEED,
                  size: int | None = rules.SAMPLE_SIZE,
                  tiebreak: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """The first ``size`` rows by sample key, then ``tiebreak``; all rows when fewer.

    Adds a ``sample_key`` column. The order is a hash of the seed and the
    row key, so the same rows are drawn whatever the partitioning. Spark
    plans the sort-and-limit as a per-task top-k followed by a merge of at
    most ``size`` rows per task. ``size=None`` keys every row.
    """
    keyed = df.withColumn("sample_key", sample_key(key, seed))
    if size is None:
        return keyed
    return keyed.orderBy("sample_key", *tiebreak).limit(size)


def sample_by_file(spark: SparkSession, table: str, store: str, where: str = "true", key: str = "review_id",
                   seed: int = rules.SAMPLE_SEED, size: int = rules.SAMPLE_SIZE,
                   tiebreak: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """:func:`seeded_sample` of a growing table's rows that meet ``where``, reading only its new files.

    Each file leaves its own ``size`` first rows in ``store``; the first of all
    these are the sample. A store belongs to one condition, seed and size.
    """
    order = Window.partitionBy("file").orderBy("sample_key", *tiebreak)

    def first_rows(rows: DataFrame) -> DataFrame:
        keyed = rows.where(where).withColumn("sample_key", sample_key(key, seed))
        return keyed.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")

    return summaries_by_file(spark, table, store, first_rows).drop("file").orderBy("sample_key", *tiebreak).limit(size)
