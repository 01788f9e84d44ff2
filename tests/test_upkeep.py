"""A shortlist kept current from changed datasets alone equals one made from scratch."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfscope.plans import feed_sql, triage, upkeep
from tests.oracle import assert_matches_sql

SCHEMA = ("id string, catalog_pos long, description string, tags array<string>, downloads long, likes long, gated string, "
          "card_data string")


def catalog_of(spark, rows):
    order = F.struct(F.col("catalog_pos").isNull().alias("new"), F.col("catalog_pos").alias("pos"))
    return spark.createDataFrame([(i, *row) for i, row in rows.items()], SCHEMA).withColumn("listing_order", order)


def test_equals_a_full_run_after_changes(spark, out_dir):
    # Made-up datasets; lists of three hits run short when datasets are deleted.
    rng = random.Random(3)
    names = ["shop", "review", "sales", "churn", "other"]

    def row(pos):
        return pos, rng.choice(["customer reviews", "product sales", None]), ["tag"], rng.randrange(10_000), rng.randrange(50), "False", None

    rows = {f"a{i:02d}/{rng.choice(names)}-{rng.choice(names)}": row(i) for i in range(40)}
    asked = [(1, "review", 3), (2, "shop sales", 3), (3, "churn", 100), (4, "nothing here", 3)]
    store = f"{out_dir}/kept"
    changed = None
    for step in range(4):
        terms = spark.createDataFrame(asked, "term_ord long, term string, hit_limit int")
        catalog = catalog_of(spark, rows)
        got = upkeep.keep_shortlist(catalog, terms, store, changed)
        want = triage.shortlist_of(catalog, terms, "listing_order")
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
        gone = [i for i in rows if "review" in i][:2] + rng.sample(sorted(rows), 3)
        for i in gone:
            rows.pop(i, None)
        altered = rng.sample(sorted(rows), 4)
        for i in altered:
            rows[i] = (rows[i][0], *row(0)[1:])
        new = [f"new{step}/{name}-review" for name in names]
        rows |= {i: row(None) for i in new}
        changed = spark.createDataFrame([(i,) for i in gone + altered + new], "dataset_id string")
        if step == 1:
            asked = [(1, "sales", 3), *asked[1:], (5, "other", 2)]


def test_change_feed_gives_the_refreshed_shortlist(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_matches_sql(upkeep.shortlist_upkeep(spark, folder), feed_sql.SHORTLIST_REFRESH_SQL, folder)
