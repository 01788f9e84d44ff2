"""What became of the datasets that the triage rules would have judged half a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators.changefeed import STATE_FIELDS, distinct_messages
from shelfscope.operators.ordered import number_in_order
from shelfscope.operators.scoring import normalize_catalog, score_catalog
from shelfscope.plans.triage import first_listing
from shelfscope.session import reuse
from shelfscope.sources import tables

QUARTER = "INTERVAL 3 MONTHS"


def decisions_in_hindsight(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Per first day of a quarter and decision: the datasets judged so, and how they fared half a year later.

    A state of a dataset holds until its next one; only states that hold at the
    start of some quarter are scored, each once. Then a dataset is a row for each
    such quarter, of its id, decision and downloads alone.
    """
    fields = ["op", "at", "update_id", *STATE_FIELDS]
    listed = first_listing(catalog).withColumns({"op": F.lit("upsert"), "at": F.col("last_modified"), "update_id": F.lit(None).cast("bigint")})
    changed = distinct_messages(updates).select(F.col("dataset_id").alias("id"), F.col("changed_at").alias("at"), "*").drop("dataset_id")
    # A null update id, that of the listing, comes before all others.
    states = reuse(listed.select("id", *fields).unionByName(changed.select("id", *fields)).where("at IS NOT NULL"))
    last = states.agg(F.max("at")).first()[0]
    held = number_in_order(states, "id", ["at", "update_id"], next_of="at", next_as="until")
    start = F.date_trunc("quarter", F.col("at"))
    start = F.when(start == F.col("at"), start).otherwise(start + F.expr(QUARTER))
    until = F.coalesce("until", F.lit(last) + F.expr("INTERVAL 1 MICROSECOND"))
    held = held.withColumn("start", start).withColumn("until", until).where("start < until")
    scored = score_catalog(normalize_catalog(held, keep=("op", "start", "until")), F.lit(""))
    quarters = F.expr(f"filter(sequence(start, until, {QUARTER}), q -> q < until)")
    rows = scored.select("dataset_id", (F.col("op") == "delete").alias("gone"), "decision", "downloads", F.explode(quarters).alias("as_of"))
    # From its first quarter on, a dataset has a row for each.
    later = Window.partitionBy("dataset_id").orderBy("as_of")
    seen = rows.withColumn("later", F.lead(F.struct("gone", "downloads"), 2).over(later)).where("later IS NOT NULL AND NOT gone")
    stays = ~F.col("later.gone")
    return seen.groupBy(F.to_date("as_of").alias("as_of"), "decision").agg(
        F.count(F.lit(1)).alias("datasets"), F.count_if("later.gone").alias("deleted"),
        F.count_if(stays & (F.col("later.downloads") > F.col("downloads"))).alias("grown"),
        F.avg("downloads").alias("avg_downloads"), F.avg(F.when(stays, F.col("later.downloads"))).alias("avg_later_downloads"))


def triage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triage rules tested against the catalog's past."""
    return decisions_in_hindsight(tables.catalog(spark, data_dir), tables.updates(spark, data_dir))
