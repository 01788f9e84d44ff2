"""Per-key ordered computations that stay balanced when one key holds a large
share of the rows.

A window partitioned by a key sends every row of that key to one task, so a
dataset with a third of all messages would be sorted by a single task. Here
rows are range-partitioned on (key, order columns) instead: Spark samples the
sort keys, so a key with many rows is cut into several consecutive chunks of
bounded size, numbered in order. Each chunk is ranked on its own, and a small
per-(key, chunk) summary - one row per chunk a key spans - carries what the
earlier or later chunks contribute: row offsets, running maxima and the first
value of the next chunk. The chunked rows are checkpointed to the shared
checkpoint folder, so the chunk windows and the summary read the same chunk
numbers (two range shuffles would each sample their own bounds), and a lost
executor's work restarts from the chunked rows. Without a checkpoint folder
they are persisted instead: both branches then read one range shuffle, whose
bounds stay fixed if lost partitions are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import reuse


def chunked(df: DataFrame, key: str, order: list[str], chunks: int | None = None) -> DataFrame:
    """``df`` range-partitioned by (key, *order) with its chunk number in ``_chunk``.

    Chunks follow each other in (key, *order) order; a key's rows span one
    or more consecutive chunks. ``chunks`` defaults to the shuffle partitions.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
            .withColumn("_chunk", F.spark_partition_id()))
    return reuse(rows)


def _join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Attach the per-(key, chunk) summary to every row; a null key is a key too."""
    s = summary.withColumnRenamed(key, "_skey").withColumnRenamed("_chunk", "_schunk")
    cond = rows[key].eqNullSafe(s["_skey"]) & (rows["_chunk"] == s["_schunk"])
    return rows.join(s, cond).drop("_skey", "_schunk")


def number_in_order(df: DataFrame, key: str, order: list[str], position: str = "position",
                    next_of: str | None = None, next_as: str = "next_value",
                    chunks: int | None = None) -> DataFrame:
    """Add each row's 1-based position among the rows of its key in ``order``,
    and with ``next_of`` the value of that column in the key's next row
    (null for the last row), as ``row_number`` and ``lead`` over a window per
    key would, without putting a key's rows in one task."""
    c = chunked(df, key, order, chunks)
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    c = c.withColumn("_local", F.row_number().over(local))
    if next_of:
        c = c.withColumn("_lead", F.lead(next_of).over(local))
    first_fields = list(order) + ([next_of] if next_of and next_of not in order else [])
    summary = c.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_rows"),
                                           F.min(F.struct(*first_fields)).alias("_first"))
    across = Window.partitionBy(key).orderBy("_chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.lead(F.col("_first")[next_of]).over(across).alias("_next_first")] if next_of else []
    summary = summary.select(key, "_chunk", "_rows",
                             F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"), *extra)
    out = _join_summary(c, summary, key).withColumn(position, F.col("_local") + F.col("_offset"))
    if next_of:
        out = out.withColumn(next_as, F.when(F.col("_local") == F.col("_rows"), F.col("_next_first"))
                             .otherwise(F.col("_lead")))
    return out.drop("_chunk", "_local", "_lead", "_rows", "_offset", "_next_first")


def max_before(df: DataFrame, key: str, order: list[str], value: str, out: str = "prior_max",
               chunks: int | None = None) -> DataFrame:
    """Add the largest ``value`` among the rows of the same key that come
    earlier in ``order`` (null for a key's first row), as a running maximum
    over a window per key would, without putting a key's rows in one task."""
    c = chunked(df, key, order, chunks)
    local = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_local_prior", F.max(value).over(local))
    summary = c.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_chunk", F.max("_chunk_max").over(earlier).alias("_earlier"))
    return (_join_summary(c, summary, key)
            .withColumn(out, F.greatest("_local_prior", "_earlier"))
            .drop("_chunk", "_local_prior", "_earlier"))
