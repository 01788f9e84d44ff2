"""Streaming change-feed jobs: live catalog, live shortlist and feed monitoring.

The change feed is read as a file stream. A streaming aggregation keeps,
per dataset, the winning change so far (latest changed_at, then larger
update_id); its state makes the result independent of arrival order, and
a redelivered or older message leaves the winner as it was. Each
micro-batch upserts the datasets whose winner changed into the current
catalog table (deletes remove them), and the live shortlist is refreshed
bucket by bucket from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.changefeed import CATALOG_COLUMNS, STATE_FIELDS, normalized_op
from shelfscope.plans import triage
from shelfscope.plans.feed import as_catalog, start_state
from shelfscope.session import adaptive_execution, fresh_path
from shelfscope.sources import tables
from shelfscope.sources.buckets import is_stored, merge_by_bucket, month_bucket, read_bucketed, seed_buckets, upsert_buckets


def _winners(stream: DataFrame) -> DataFrame:
    fields = ["changed_at", "update_id", "op", *STATE_FIELDS]
    return (stream.withColumn("op", normalized_op())
            .groupBy("dataset_id").agg(F.max(F.struct(*fields)).alias("_w"))
            .select("dataset_id", *[F.col(f"_w.{f}").alias(f) for f in fields]))


def _apply_batch(spark: SparkSession, start: DataFrame, winners: DataFrame, path: str) -> None:
    """Upsert the datasets whose winning change moved into the current catalog."""
    s = start.select("dataset_id", "catalog_pos", "author", F.col("created_at").alias("_created"))
    rows = winners.join(s, "dataset_id", "left").select(
        "dataset_id", "catalog_pos", "author", *STATE_FIELDS,
        F.coalesce("_created", "changed_at").alias("created_at"),
        F.col("changed_at").alias("last_modified"),
        (F.col("op") == "delete").alias("_delete"))
    upsert_buckets(spark, rows.select(*CATALOG_COLUMNS, "_delete"), path, ["dataset_id"],
                   delete_col="_delete")


def _current_catalog(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    schema = start_state(tables.catalog(spark, data_dir)).select(*CATALOG_COLUMNS).schema
    return read_bucketed(spark, f"{base}/catalog", list(CATALOG_COLUMNS), schema)


def _run_feed(spark: SparkSession, data_dir: str, base: str, extra=None,
              max_files_per_trigger: int | None = None) -> None:
    start = start_state(tables.catalog(spark, data_dir)).select(*CATALOG_COLUMNS)
    seed_buckets(spark, start, f"{base}/catalog", ["dataset_id"])
    winners = _winners(tables.stream_table(spark, data_dir, "hub_updates", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(spark, start, batch, f"{base}/catalog")
        if extra is not None:
            extra(batch_id)

    q = (winners.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def catalog_updates_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The current catalog, kept up to date from the change-feed stream.

    ``state_dir`` holds the checkpoint and the ``catalog`` table; running
    again with it resumes after the messages already applied.
    """
    base = (state_dir or fresh_path(spark, "catalog_updates")).rstrip("/")
    _run_feed(spark, data_dir, base, max_files_per_trigger=max_files_per_trigger)
    return _current_catalog(spark, data_dir, base)


def shortlist_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A live shortlist, re-triaged after every micro-batch of catalog changes.

    After each batch the shortlist is recomputed from the current catalog
    (one scan with the per-term limits) and only its changed buckets are
    rewritten in the stored ``shortlist`` table. Until the first change
    arrives, the shortlist is that of the snapshot.
    """
    base = (state_dir or fresh_path(spark, "shortlist_stream")).rstrip("/")
    terms = tables.search_terms(spark, data_dir)

    def refresh(batch_id: int | None = None) -> DataFrame:
        current = as_catalog(_current_catalog(spark, data_dir, base))
        fresh = triage.shortlist_of(current, terms, order_col="listing_order")
        return merge_by_bucket(spark, fresh.select(*triage.SHORTLIST_COLUMNS), f"{base}/shortlist",
                               "dataset_id")

    _run_feed(spark, data_dir, base, refresh, max_files_per_trigger)
    if not is_stored(spark, f"{base}/shortlist"):
        return refresh()
    return read_bucketed(spark, f"{base}/shortlist", list(triage.SHORTLIST_COLUMNS))


def update_arrival_lag_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              late_after_seconds: int = 86_400) -> DataFrame:
    """Per hour of arrival: messages, redeliveries, worst lag and late messages.

    Two streaming aggregations share the feed: one counts rows, lag and
    late messages per hour; the other counts distinct update ids per hour
    after a streaming de-duplication, which remembers every id: a copy may
    be delivered however late.
    """
    base = (state_dir or fresh_path(spark, "arrival_lag")).rstrip("/")
    stream = tables.stream_table(spark, data_dir, "hub_updates", max_files_per_trigger)
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    rows = (stream.select(hour, lag.alias("lag"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("messages"),
                                 F.max("lag").alias("max_lag_seconds"),
                                 F.sum(F.when(F.col("lag") > late_after_seconds, 1).otherwise(0))
                                 .cast("bigint").alias("late_messages")))
    distinct = (stream.select(hour, "update_id")
                .dropDuplicates(["hour", "update_id"])
                .groupBy("hour").agg(F.count(F.lit(1)).alias("distinct_ids")))
    for name, df in (("rows", rows), ("distinct", distinct)):
        path = f"{base}/{name}"

        def sink(batch: DataFrame, batch_id: int, path=path) -> None:
            with adaptive_execution(batch.sparkSession):  # or each task writes a file for every month
                upsert_buckets(spark, batch, path, ["hour"], bucket=month_bucket("hour"))

        (df.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{base}/checkpoint_{name}")
         .trigger(availableNow=True).start().awaitTermination())
    r = read_bucketed(spark, f"{base}/rows", schema=rows.schema)
    d = read_bucketed(spark, f"{base}/distinct", schema=distinct.schema)
    return r.join(d, "hour", "left").select(
        "hour", "messages",
        (F.col("messages") - F.coalesce("distinct_ids", F.lit(0))).alias("redelivered"),
        "max_lag_seconds", "late_messages")
