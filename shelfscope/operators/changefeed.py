"""Change-feed operators: redelivery removal, latest-wins merge and history.

The feed may redeliver a message (same update_id, same content), deliver
changes out of event order and change one dataset many times. Every merge
here depends only on event order - changed_at, then update_id - so the
result is the same whatever order or batches the messages arrive in, and
applying the same messages twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import strip_ws
from shelfscope.operators.ordered import number_in_order

STATE_FIELDS = ("downloads", "likes", "gated", "card_data", "description", "tags")
CATALOG_COLUMNS = ("dataset_id", "catalog_pos", "author", "description", "tags", "downloads",
                   "likes", "gated", "card_data", "created_at", "last_modified")


def normalized_op(c="op"):
    """Operation name trimmed and lowercased ('upsert' or 'delete')."""
    return F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id (redelivered copies are identical), op normalized."""
    return updates.dropDuplicates(["update_id"]).withColumn("op", normalized_op())


def latest_change(updates: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Per dataset, the change with the latest changed_at, ties to the larger update_id.

    A grouped maximum over (changed_at, update_id, ...), combined inside each
    task before the shuffle, so a dataset that changes very often costs one
    running maximum per task rather than a sort of all its messages.
    """
    fields = ["changed_at", "update_id", "op", *STATE_FIELDS]
    return (updates.groupBy(key).agg(F.max(F.struct(*fields)).alias("_w"))
            .select(key, *[F.col(f"_w.{f}").alias(f) for f in fields]))


def apply_changes(start: DataFrame, winners: DataFrame) -> DataFrame:
    """Current catalog state from start rows and each dataset's winning change.

    ``start`` has the catalog columns with ``dataset_id``; ``winners`` one
    row per dataset (see :func:`latest_change`). Deletes remove the dataset;
    upserts replace the state fields and ``last_modified`` while keeping
    author, created_at and catalog_pos (a new dataset gets created_at =
    changed_at). Datasets without a change keep their start row.
    """
    s = start.select(*[F.col(c).alias(f"s_{c}") for c in CATALOG_COLUMNS])
    w = winners.select("dataset_id", *[F.col(c).alias(f"w_{c}") for c in
                                       ("changed_at", "op", *STATE_FIELDS)])
    both = s.join(w, s["s_dataset_id"] == w["dataset_id"], "full")
    changed = F.col("w_op").isNotNull()
    cols = {
        "dataset_id": F.coalesce("s_dataset_id", "dataset_id"),
        "catalog_pos": F.col("s_catalog_pos"),
        "author": F.col("s_author"),
        "created_at": F.coalesce("s_created_at", "w_changed_at"),
        "last_modified": F.when(changed, F.col("w_changed_at")).otherwise(F.col("s_last_modified")),
    }
    for f in STATE_FIELDS:
        cols[f] = F.when(changed, F.col(f"w_{f}")).otherwise(F.col(f"s_{f}"))
    return (both.where(~F.coalesce(F.col("w_op") == "delete", F.lit(False)))
            .select(*[cols[c].alias(c) for c in CATALOG_COLUMNS]))


def version_history(start: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per version of every dataset with its validity interval.

    The start row is version 1 from its last_modified; every distinct change
    not earlier than that follows in (changed_at, update_id) order. A
    dataset first seen in the feed starts at its first change. Versions are
    numbered in range-partitioned chunks, so a dataset that changes very
    often is numbered by several tasks.
    """
    snap = start.select("dataset_id", F.col("last_modified").alias("valid_from"),
                        F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("update_id"),
                        F.lit(False).alias("is_deleted"), "downloads", "likes", "gated")
    since = start.select("dataset_id", F.col("last_modified").alias("_since"))
    deleted = F.col("op") == "delete"
    changes = (messages.join(since, "dataset_id", "left")
               .where(F.col("_since").isNull() | (F.col("changed_at") >= F.col("_since")))
               .select("dataset_id", F.col("changed_at").alias("valid_from"), F.lit(1).alias("_kind"),
                       "update_id", deleted.alias("is_deleted"),
                       *[F.when(~deleted, F.col(c)).alias(c) for c in ("downloads", "likes", "gated")]))
    versions = snap.unionByName(changes)
    numbered = number_in_order(versions, "dataset_id", ["valid_from", "_kind", "update_id"],
                               position="version", next_of="valid_from", next_as="valid_to")
    return numbered.select(
        "dataset_id", F.col("version").cast("int").alias("version"), "valid_from", "valid_to",
        "is_deleted", "downloads", "likes", "gated")
