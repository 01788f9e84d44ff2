"""Outputs that a failed rerun can't destroy, and summaries that are kept per input file.

A published folder holds one sub-folder for each version and a small table that
names them in order. A version counts only once it is complete and named there,
so a job that breaks halfway leaves the former version as the current one. Old
versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _named(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table of finished versions, or None before the first one."""
    try:
        return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/finished")
    except AnalysisException:
        return None


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the version published last, or None before the first one."""
    named = _named(spark, path, "number long, version string")
    last = named.orderBy(F.desc("number"), "version").first() if named else None
    return f"{path.rstrip('/')}/versions/{last['version']}" if last else None


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``path`` and make it the current version."""
    path, version = path.rstrip("/"), uuid.uuid4().hex
    write(f"{path}/versions/{version}")
    named = _named(spark, path, "number long, version string")
    number = 1 + ((named.agg(F.max("number")).first()[0] or 0) if named else 0)
    (spark.createDataFrame([(number, version)], "number long, version string").coalesce(1)
     .write.mode("append").parquet(f"{path}/finished"))
    return f"{path}/versions/{version}"


def summaries_by_file(spark: SparkSession, table: str, store: str,
                      summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summaries of each file of a Parquet table, of which only files not seen before are read.

    ``summarise`` gets the new files' rows with their ``file`` and must keep that
    column as a key. Its results are added to ``store``; those of files that the
    table no longer has are left out. Files are taken never to change.
    """
    store, schema = store.rstrip("/"), "version string, file string"
    rows = spark.read.parquet(table)
    files = set(rows.inputFiles())
    named = _named(spark, store, schema)
    seen = {r["file"]: r["version"] for r in named.collect()} if named else {}
    new = sorted(files - set(seen))
    if new or not seen:
        version = uuid.uuid4().hex
        # An empty list of files still gives the summaries' columns.
        fresh = spark.read.schema(rows.schema).parquet(*new) if new else rows.limit(0)
        summarise(fresh.withColumn("file", F.input_file_name())).write.parquet(f"{store}/versions/{version}")
        listed = [(version, file) for file in new or [""]]
        spark.createDataFrame(listed, schema).coalesce(1).write.mode("append").parquet(f"{store}/finished")
        seen |= {file: version for version, file in listed}
    kept = spark.read.parquet(*[f"{store}/versions/{v}" for v in sorted(set(seen.values()))])
    return kept.join(spark.createDataFrame([(f,) for f in sorted(files)], "file string"), "file", "left_semi")
