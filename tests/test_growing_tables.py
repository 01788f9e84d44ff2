"""Summaries of a growing table, outputs whose rerun breaks, and splits read without other datasets' files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfscope.plans import review_job
from shelfscope.sources import sinks, tables, versions
from tests.streams import same_rows


@pytest.fixture()
def growing(spark, sf0001, out_dir):
    """A table that gets its reviews in three steps, and the reviews so far."""
    reviews = tables.reviews(spark, sf0001).where("review_id is not null").dropDuplicates(["review_id"])
    path = f"{out_dir}/reviews"

    def steps():
        for step in range(3):
            part = reviews.where(F.pmod("review_id", F.lit(3)) == step)
            part.repartition(2).write.mode("append").parquet(path)
            yield path, spark.read.parquet(path)
    return steps


def test_only_new_files_are_summarised(spark, growing, out_dir):
    seen = []

    def summarise(rows):
        seen.append(len(rows.inputFiles()))
        return rows.groupBy("file").count()

    for path, rows in growing():
        for _ in range(2):
            kept = versions.summaries_by_file(spark, path, f"{out_dir}/kept", summarise)
            assert kept.agg(F.sum("count")).first()[0] == rows.count()
    assert seen == [2, 2, 2]


def test_a_broken_rerun_leaves_the_old_output(spark, out_dir):
    good = spark.createDataFrame([(2, "b"), (1, "a")], "n int, s string")
    broken = good.withColumn("n", F.when(F.col("s") == "a", F.raise_error(F.lit("made to fail"))).otherwise(F.col("n")))
    assert versions.current(spark, f"{out_dir}/csv") is None
    sinks.publish_csv(good, f"{out_dir}/csv", order_by=["n"])
    sinks.publish_report({"one": good, "two": good.limit(1)}, f"{out_dir}/report")
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish_csv(broken, f"{out_dir}/csv", order_by=["s"])
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish_report({"one": good.limit(0), "two": broken}, f"{out_dir}/report")
    read = sinks.read_csv(spark, versions.current(spark, f"{out_dir}/csv"), good.schema)
    assert [tuple(r) for r in read.collect()] == [(1, "a"), (2, "b")]
    same_rows(spark.read.parquet(f"{versions.current(spark, f'{out_dir}/report')}/one"), good)
    sinks.publish_csv(good.limit(0), f"{out_dir}/csv")
    assert sinks.read_csv(spark, versions.current(spark, f"{out_dir}/csv"), good.schema).isEmpty()


def test_a_stored_split_opens_no_other_files(spark, odd, out_dir):
    review_job.store_by_split(spark, odd, f"{out_dir}/splits")
    found = review_job.dataset_split_scan(spark, odd, stored=f"{out_dir}/splits")
    full = review_job.dataset_split_scan(spark, odd)
    assert found.columns == full.columns
    same_rows(found, full)
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("], PushedFilters")[0]
    assert "isnotnull(dataset_id" in filters and "isnotnull(split" in filters
