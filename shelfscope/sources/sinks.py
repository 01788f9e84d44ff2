"""Writers: CSV exports, named report tables and plain tables.

Outputs are folders of part files written by the executors; nothing is
funnelled through the driver. ``write_*`` replace earlier output at the same
location. ``publish_*`` keep it readable until the new output is complete:
``versions.current`` gives the folder to read.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscope.sources.versions import publish

log = logging.getLogger("shelfscope")

# CSV options that keep values exactly as they are: quotes escaped by
# doubling, empty strings written as nothing, no trimming of white space.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, order_by: list[Column | str] | None = None,
              single_file: bool = False, columns: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, in ``order_by`` order, replacing old output.

    A global sort range-partitions the rows, so part files follow each other
    in order. ``single_file`` merges the sorted partitions into one file and
    is meant for small results such as a shortlist or a preview. ``columns``
    picks the written columns after sorting, so sort keys need not be written.
    """
    out = df.orderBy(*order_by) if order_by else df
    if columns:
        out = out.select(*columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write one table; ``partition_by`` lays it out in key folders."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Write several named tables under one folder, one sub-folder per table."""
    for name, table in tables.items():
        write_table(table, f"{path.rstrip('/')}/{name}", fmt=fmt)


def publish_csv(df: DataFrame, path: str, **options) -> str:
    """:func:`write_csv` as a new version of ``path``; the former one stays current until this one is complete."""
    return publish(df.sparkSession, path, lambda folder: write_csv(df, folder, **options))


def publish_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> str:
    """:func:`write_report` as a new version of ``path``: its tables change all at once or not at all."""
    spark = next(iter(tables.values())).sparkSession
    return publish(spark, path, lambda folder: write_report(tables, folder, fmt))


def report_counts(spark: SparkSession, path: str, job: str, counts: dict[str, int]) -> DataFrame:
    """Log a job's row counts and keep them as a one-row table next to its output."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
    row = spark.createDataFrame([tuple(int(v) for v in counts.values())],
                                ", ".join(f"{k} BIGINT" for k in counts))
    write_table(row.coalesce(1), f"{path.rstrip('/')}/_counts")
    return row
