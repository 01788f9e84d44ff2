"""Streaming jobs end equal to their batch counterparts, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import feed
from shelfscope.streaming import catalog_streams
from tests.streams import chunked_copy, folder_tables, release, same_rows


def _replay(spark, data_dir, table, order_by, job):
    """Run ``job`` over the first half of the chunks, stop, release the rest, run again."""
    folder, chunks = chunked_copy(data_dir, table, order_by, parts=4,
                                  others=("hub_datasets", "search_terms"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    release(folder, chunks[:2])
    job(spark, folder, state_dir=state, max_files_per_trigger=1)
    release(folder, chunks[2:])
    return job(spark, folder, state_dir=state, max_files_per_trigger=1), folder


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_stream_equals_batch_merge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    live, _ = _replay(spark, data_dir, "hub_updates", "arrived_at",
                      catalog_streams.catalog_updates_stream)
    same_rows(live, feed.catalog_apply_updates(spark, data_dir))


def test_shortlist_stream_equals_refresh(spark, sf001):
    live, _ = _replay(spark, sf001, "hub_updates", "arrived_at", catalog_streams.shortlist_stream)
    same_rows(live, feed.shortlist_refresh(spark, sf001))


def test_replayed_feed_changes_nothing(spark, sf001):
    folder, chunks = chunked_copy(sf001, "hub_updates", "arrived_at", parts=2)
    release(folder, chunks)
    state = tempfile.mkdtemp(prefix="stream-state-")
    first = catalog_streams.catalog_updates_stream(spark, folder, state_dir=state).collect()
    # The same messages delivered again under a new file name are redeliveries.
    import shutil
    shutil.copy(f"{folder}/hub_updates_000.parquet", f"{folder}/hub_updates_900.parquet")
    again = catalog_streams.catalog_updates_stream(spark, folder, state_dir=state).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_arrival_lag_stream(spark, sf001):
    live, _ = _replay(spark, sf001, "hub_updates", "arrived_at",
                      catalog_streams.update_arrival_lag_stream)
    u = spark.read.parquet(f"{sf001}/hub_updates.parquet")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("changed_at")) / 1e6
    expected = (u.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
                .agg(F.count("*").alias("messages"),
                     (F.count("*") - F.count_distinct("update_id")).alias("redelivered"),
                     F.max(lag).alias("max_lag_seconds"),
                     F.sum(F.when(lag > 86400, 1).otherwise(0)).alias("late_messages")))
    same_rows(live, expected)


def test_arrival_lag_is_stored_in_one_file_a_month(spark, sf001):
    folder, chunks = chunked_copy(sf001, "hub_updates", "update_id", 2)
    state = tempfile.mkdtemp(prefix="stream-state-")
    for chunk in chunks:
        release(folder, [chunk])
        catalog_streams.update_arrival_lag_stream(spark, folder, state_dir=state)
        for table in ("rows", "distinct"):
            stored = spark.read.parquet(f"{state}/{table}").select("_bucket", F.input_file_name())
            assert stored.distinct().count() == stored.select("_bucket").distinct().count() > 10


@pytest.mark.parametrize("job", [
    catalog_streams.shortlist_stream,
    catalog_streams.update_arrival_lag_stream,
])
def test_stream_reads_tables_stored_as_folders(spark, sf0001, job):
    live = job(spark, folder_tables(sf0001))
    assert live.count() > 0
    same_rows(live, job(spark, sf0001))


@pytest.mark.parametrize("job", [
    catalog_streams.update_arrival_lag_stream,
])
def test_stream_without_any_file_gives_no_rows(spark, sf0001, job):
    assert job(spark, _before_the_first_file(sf0001)).collect() == []


def test_shortlist_before_the_first_change_is_that_of_the_snapshot(spark, sf0001):
    folder, state = _before_the_first_file(sf0001), tempfile.mkdtemp(prefix="stream-state-")
    live = catalog_streams.shortlist_stream(spark, folder, state_dir=state)
    assert live.count() > 0
    same_rows(live, feed.shortlist_refresh(spark, folder))
    shutil.copy(f"{sf0001}/hub_updates.parquet", f"{folder}/hub_updates.parquet/first.parquet")
    same_rows(catalog_streams.shortlist_stream(spark, folder, state_dir=state), feed.shortlist_refresh(spark, sf0001))


def _before_the_first_file(data_dir: str) -> str:
    """A copy of the catalog with empty folders for the tables that are streamed."""
    folder = folder_tables(data_dir, names=("hub_datasets", "search_terms"))
    for name in ("hub_updates", "product_reviews"):
        os.mkdir(f"{folder}/{name}.parquet")
    return folder
