"""Written shortlist, report, preview and charts read back as the jobs return them."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscope.operators.profiling import column_widths
from shelfscope.plans import catalog_reports, review_job, triage
from shelfscope.sources.sinks import read_csv
from tests.streams import same_rows


def test_shortlist_is_written_in_ranked_order(spark, sf0001, out_dir):
    for _ in range(2):  # a rerun replaces the output
        result = triage.dataset_shortlist(spark, sf0001, output_dir=out_dir)
    written = read_csv(spark, f"{out_dir}/dataset_results", result.schema)
    ranked = triage.shortlist_ranking(spark, sf0001).orderBy("position").collect()
    assert [r.dataset_id for r in written.collect()] == [r.dataset_id for r in ranked]
    same_rows(spark.read.parquet(f"{out_dir}/report/shortlist"), triage.dataset_shortlist(spark, sf0001))
    assert spark.read.parquet(f"{out_dir}/_counts").first().shortlist_rows == len(ranked)


def test_review_report_holds_every_table(spark, sf0001, out_dir):
    returned = review_job.review_analysis(spark, sf0001, output_dir=out_dir)
    same_rows(returned, review_job.review_analysis(spark, sf0001))
    same_rows(spark.read.parquet(f"{out_dir}/report/overview"), review_job.review_overview(spark, sf0001))
    same_rows(spark.read.parquet(f"{out_dir}/report/column_summary"), review_job.review_column_summary(spark, sf0001))
    same_rows(spark.read.parquet(f"{out_dir}/charts"), review_job.review_chart_series(spark, sf0001))
    for name, group, size in review_job.TERM_SHEETS:
        sheet = f"{group}_{'words' if size == 1 else 'phrases'}"
        same_rows(spark.read.parquet(f"{out_dir}/report/{name}"),
                  returned.where(F.col("sheet") == sheet).select("term", "count"))
    preview = review_job.review_preview(spark, sf0001)
    written = read_csv(spark, f"{out_dir}/sample_rows", preview.schema)
    assert [r.review_id for r in written.collect()] == [r.review_id for r in preview.collect()]


def test_best_and_kept_term_of_each_dataset(spark, sf0001):
    hits: dict[str, list] = {}
    for h in triage.search_hits_scored(spark, sf0001).collect():
        hits.setdefault(h.dataset_id, []).append(h)
    want = set()
    for name, of in hits.items():
        best = min(of, key=lambda h: (-h.overall_score, h.term_ord, h.hit_rank))
        kept = min(of, key=lambda h: (h.term_ord, h.hit_rank))
        want.add((name, best.term_ord, best.overall_score, kept.term_ord, kept.overall_score,
                  len({h.term_ord for h in of})))
    assert {tuple(r) for r in catalog_reports.dataset_best_term(spark, sf0001).collect()} == want


def test_zeros_and_blanks_have_no_width(spark):
    df = spark.createDataFrame([(0, 0.0, "", None), (1234567, 0.5, "", None)], "n INT, x DOUBLE, s STRING, long_name STRING")
    assert [(r.position, r.width) for r in column_widths(df).collect()] == [(1, 9), (2, 5), (3, 3), (4, 11)]


def test_shortlist_widths_fit_the_written_values(spark, sf0001):
    rows = triage.dataset_shortlist(spark, sf0001).collect()
    got = {r.column_name: r.width for r in triage.shortlist_column_widths(spark, sf0001).collect()}
    assert list(got) == list(triage.SHORTLIST_COLUMNS)
    for name, width in got.items():
        assert width == min(max([len(name)] + [len(str(r[name])) for r in rows if r[name]]) + 2, 45)


def test_column_roles_of_each_table(spark, sf0001):
    got = {r.table_name: (r.text_column, r.label_column) for r in review_job.review_column_roles(spark, sf0001).collect()}
    assert got["product_reviews"] == ("text", "label")
    assert got["pages"][0] == "html"
    assert got["documents"][0] == "text"
