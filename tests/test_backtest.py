"""The backtest equals a plain walk over every dataset's states."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shelfscope.plans import backtest
from shelfscope.plans.triage import catalog_rows_scored, first_listing
from shelfscope.sources import tables


def expected(spark, data_dir):
    catalog, updates = tables.catalog(spark, data_dir), tables.updates(spark, data_dir)
    fields = ["id", "description", "tags", "downloads", "likes", "gated", "card_data"]
    listed = first_listing(catalog).select(*fields, F.col("last_modified").alias("at"), F.lit(-1).alias("number"), F.lit("upsert").alias("op"))
    changed = updates.dropDuplicates(["update_id"]).withColumnRenamed("dataset_id", "id").select(
        *fields, F.col("changed_at").alias("at"), F.col("update_id").alias("number"), F.lower(F.trim("op")).alias("op"))
    rows = listed.union(changed).withColumn("catalog_pos", F.monotonically_increasing_id()).where("at IS NOT NULL").persist()
    decisions = {r.catalog_pos: r.decision for r in catalog_rows_scored(rows).select("catalog_pos", "decision").collect()}
    states = defaultdict(list)
    for r in rows.select("id", F.unix_micros("at").alias("at"), "number", "op", "downloads", "catalog_pos").collect():
        states[r.id].append((r.at, r.number, r.op == "delete", r.downloads or 0, decisions[r.catalog_pos]))
    last = max(s[-1][0] for s in map(sorted, states.values()))
    quarters = [dt.datetime(y, m, 1, tzinfo=dt.timezone.utc) for y in range(2000, 2040) for m in (1, 4, 7, 10)]
    out = defaultdict(list)
    for now, then in zip(quarters, quarters[2:]):
        if then.timestamp() * 1e6 <= last:
            for held in states.values():
                a, b = (max((s for s in held if s[0] <= q.timestamp() * 1e6), default=None) for q in (now, then))
                if a and not a[2]:
                    out[now.date(), a[4]].append((a[3], b[2], b[3]))
    return {key: (len(v), sum(g for _, g, _ in v), sum(not g and n > d for d, g, n in v), round(sum(d for d, _, _ in v) / len(v), 6),
                  round(sum(n for _, g, n in v if not g) / sum(not g for _, g, _ in v), 6) if any(not g for _, g, _ in v) else None)
            for key, v in out.items()}


def test_equals_a_walk_over_all_states(spark, sf0001, odd):
    for folder in (sf0001, odd):
        found = {(r.as_of, r.decision): (r.datasets, r.deleted, r.grown, round(r.avg_downloads, 6),
                                         None if r.avg_later_downloads is None else round(r.avg_later_downloads, 6))
                 for r in backtest.triage_backtest(spark, folder).collect()}
        assert found == expected(spark, folder) and found
