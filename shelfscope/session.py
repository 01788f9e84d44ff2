"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# runtime broadcast conversion (small sides are broadcast only after their
# real size is measured), skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per review id, per dataset) lives in RocksDB
    # off the JVM heap, and each batch checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are set only when given, so a
    cluster's own settings apply otherwise. On a large cluster keep the
    shuffle partitions high (thousands): adaptive execution merges the small
    ones after measuring them, but cannot split a partition that is too big.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming progress write below this
    folder, which on a cluster is shared storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application subfolder; state that must
        # survive restarts belongs next to it, under the configured root.
        root = root.rsplit("/", 1)[0]
    else:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; configure a shared folder for it")
    return root.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether a shared checkpoint folder is configured for this session."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/shelfscope/{name}-{uuid.uuid4().hex}"


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Turn adaptive execution on for a while.

    Spark turns it off in a streaming query's session, where it would change the
    partitions of stored state; a batch's own writes need it to gather small parts.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it in several branches.

    Spark shares an exchange between branches only when their plans are
    identical, and branches that keep different columns are not; an expensive
    input, such as a deduplicating shuffle of a large table, would then be
    recomputed per branch. The rows are checkpointed at once to the shared
    checkpoint folder instead (a later checkpoint would not serve the branches
    of the first action), which also cuts the lineage so a lost executor's work
    restarts from here; without a checkpoint folder they are persisted.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
