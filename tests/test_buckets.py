"""Bucketed tables: empty starts, and updates that leave other buckets unwritten."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import feed
from tests.streams import same_rows


def _files(path: str) -> dict[str, set[str]]:
    """Data files by bucket folder."""
    found: dict[str, set[str]] = {}
    for f in Path(path).glob("_bucket=*/*.parquet"):
        found.setdefault(f.parent.name, set()).add(f.name)
    return found


@pytest.mark.parametrize("job,table", [(feed.catalog_apply_updates, "catalog"), (feed.catalog_history, "history")])
def test_feed_merges_into_the_stored_table(spark, sf0001, out_dir, job, table):
    folder = tempfile.mkdtemp(prefix="feed-")
    shutil.copy(f"{sf0001}/hub_datasets.parquet", folder)
    updates = spark.read.parquet(f"{sf0001}/hub_updates.parquet")
    # The changes of one dataset come later than all others, some of them with earlier times.
    last = feed.catalog_history(spark, sf0001).orderBy(F.desc("version"), "dataset_id").first().dataset_id
    updates.where(F.col("dataset_id") != last).write.parquet(f"{folder}/hub_updates.parquet")
    job(spark, folder, output_dir=out_dir)
    before = _files(f"{out_dir}/{table}")
    for _ in range(2):
        same_rows(job(spark, sf0001, output_dir=out_dir), job(spark, sf0001))
        after = _files(f"{out_dir}/{table}")
        assert len([k for k in after if before.get(k) != after[k]]) == 1
