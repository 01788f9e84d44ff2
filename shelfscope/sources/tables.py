"""Declared schemas of the catalog and review tables, and their readers.

Every reader takes the folder that holds the tables as an argument. Tables
are read with their declared schema, so a file that lacks an optional field
reads it as NULL and a type drift fails loudly instead of silently changing
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HUB_DATASETS = T.StructType([
    T.StructField("catalog_pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("downloads", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("gated", T.StringType()),
    T.StructField("card_data", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("last_modified", T.TimestampType()),
])

HUB_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("downloads", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("gated", T.StringType()),
    T.StructField("card_data", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

DATASET_SPLITS = T.StructType([
    T.StructField("split_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("config_name", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("num_bytes", T.LongType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_ord", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("hit_limit", T.IntegerType()),
])

PRODUCT_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("label_text", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SCHEMAS = {
    "hub_datasets": HUB_DATASETS,
    "hub_updates": HUB_UPDATES,
    "dataset_splits": DATASET_SPLITS,
    "search_terms": SEARCH_TERMS,
    "product_reviews": PRODUCT_REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a known table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(data_dir, name))


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream with its declared schema.

    The table may be one file or a folder of files. New files dropped into the
    folder or next to the table (named ``<name>*.parquet``) are picked up as
    later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern is part of the path: as a filter it would also apply to the names of a folder's files.
    return reader.load(f"{data_dir.rstrip('/')}/{name}*.parquet")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_datasets")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_updates")


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_splits")
