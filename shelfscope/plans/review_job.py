"""Review analysis of one dataset split.

The job loads one split of a review dataset, draws a seeded sample of it,
detects the text and label columns, labels every sampled review with a
sentiment group and reports: an overview, a column profile, the group
counts, the 30 most frequent words and two-word phrases of the negative and
positive reviews, a preview of the first sampled rows and the series behind
the report charts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.operators.profiling import column_summary, find_label_column, find_text_column
from shelfscope.operators.sampling import seeded_sample
from shelfscope.operators.sentiment import with_sentiment
from shelfscope.operators.terms import term_counts, top_terms
from shelfscope.session import reuse
from shelfscope.sources import sinks, tables

TERM_SHEETS = (("negative_words", "negative", 1), ("positive_words", "positive", 1),
               ("negative_phrases", "negative", 2), ("positive_phrases", "positive", 2))


def split_of(reviews: DataFrame, dataset_id: str, split: str) -> DataFrame:
    """Rows of one dataset split (exact id and split name), without those two columns."""
    rows = reviews.where((F.col("dataset_id") == F.lit(dataset_id)) & (F.col("split") == F.lit(split)))
    return rows.drop("dataset_id", "split")


def dataset_split_scan(spark: SparkSession, data_dir: str,
                       dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                       split: str = rules.DEFAULT_SPLIT, stored: str | None = None) -> DataFrame:
    """Load one named split of one review dataset with its own columns.

    ``stored`` names a review table laid out by dataset and split, as
    :func:`store_by_split` or the loading job writes it; then the files of other
    datasets are never opened.
    """
    reviews = spark.read.schema(tables.PRODUCT_REVIEWS).parquet(stored) if stored else tables.reviews(spark, data_dir)
    return split_of(reviews, dataset_id, split)


def store_by_split(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write all reviews as they are into one folder for each dataset and split.

    Rows of a split are gathered before writing, so that it gets few files; large splits stay divided.
    """
    rows = tables.reviews(spark, data_dir).hint("rebalance", F.col("dataset_id"), F.col("split"))
    sinks.write_table(rows, path, partition_by=["dataset_id", "split"])


def review_sample(spark: SparkSession, data_dir: str,
                  dataset_id: str = rules.DEFAULT_REVIEW_DATASET, split: str = rules.DEFAULT_SPLIT,
                  seed: int = rules.SAMPLE_SEED, size: int = rules.SAMPLE_SIZE) -> DataFrame:
    """The seeded, exact-size sample the analysis works on, with its sample key.

    The sample holds at most ``size`` rows and every report reads it, so it
    is materialized once rather than drawn again from the split per report.
    """
    sample = seeded_sample(dataset_split_scan(spark, data_dir, dataset_id, split), "review_id",
                           seed, size)
    rest = [c for c in sample.columns if c not in ("review_id", "sample_key")]
    return reuse(sample.select("review_id", "sample_key", *rest))


@dataclass
class Analysed:
    """A labelled sample and what was detected about it."""

    dataset_id: str
    rows: DataFrame          # scanned columns, sentiment_group and sample_key
    columns: list[str]       # scanned columns, in table order
    text_column: str | None
    label_column: str | None

    def labelled(self) -> DataFrame:
        """Scanned columns plus sentiment_group (no helper columns)."""
        return self.rows.select(*[f"`{c}`" for c in self.columns], "sentiment_group")


def analyse(sample: DataFrame, dataset_id: str) -> Analysed:
    """Detect columns of a sample (with ``sample_key``) and add sentiment groups."""
    columns = [c for c in sample.columns if c != "sample_key"]
    scanned = sample.select(*[f"`{c}`" for c in columns])
    text = find_text_column(scanned)
    label = find_label_column(scanned, text)
    return Analysed(dataset_id, with_sentiment(sample, label), columns, text, label)


def _analysed(spark, data_dir, dataset_id, split, seed, size) -> Analysed:
    sample = review_sample(spark, data_dir, dataset_id, split, seed, size)
    return analyse(sample, dataset_id)


def _require_text(a: Analysed) -> str:
    if a.text_column is None:
        raise ValueError(f"no text column found in {a.dataset_id}: columns are {a.columns}")
    return a.text_column


# ------------------------------------------------------------ reports

def overview_of(a: Analysed) -> DataFrame:
    rows = a.rows.agg(F.count(F.lit(1)).alias("rows_loaded"))
    return rows.select(F.lit(a.dataset_id).alias("dataset_id"), "rows_loaded",
                       F.lit(len(a.columns) + 1).cast("int").alias("columns_loaded"),
                       F.lit(a.text_column).cast("string").alias("text_column"),
                       F.lit(a.label_column).cast("string").alias("label_column"))


def sentiment_counts_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sentiment_group").agg(F.count(F.lit(1)).alias("count"))


def top_terms_of(a: Analysed, sizes=(1, 2), top_n: int = rules.TOP_N,
                 groups=("negative", "positive")) -> DataFrame:
    """Top terms per group and n-gram size: sentiment_group, ngram_size, rank, term, count."""
    text = _require_text(a)
    chosen = a.rows.where(F.col("sentiment_group").isin(*groups))
    counts = term_counts(chosen, text, ["sentiment_group"], sizes)
    return top_terms(counts, ["sentiment_group", "ngram_size"], top_n).select(
        "sentiment_group", "ngram_size", "rank", "term", "count")


def preview_of(a: Analysed, n: int = rules.PREVIEW_ROWS) -> DataFrame:
    """First ``n`` sampled rows (sample order) with their group; keeps sample_key for ordering."""
    order = [F.col("sample_key")] + ([F.col("ingested_at")] if "ingested_at" in a.columns else [])
    return a.rows.orderBy(*order).limit(n)


def chart_series_of(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Label/value pairs of the three report charts in ascending value order."""
    titles = {name: title for name, title, _ in rules.CHARTS}
    series = counts.select(F.lit("sentiment_distribution").alias("chart"),
                           F.col("sentiment_group").alias("label"), F.col("count").alias("value"))
    for group in ("negative", "positive"):
        series = series.unionByName(
            phrases.where(F.col("sentiment_group") == group)
            .select(F.lit(f"{group}_phrases").alias("chart"), F.col("term").alias("label"),
                    F.col("count").alias("value")))
    title = F.create_map(*[F.lit(x) for kv in titles.items() for x in kv])[F.col("chart")]
    position = F.row_number().over(Window.partitionBy("chart").orderBy("value", "label"))
    return series.select("chart", title.alias("title"), position.cast("int").alias("position"),
                         "label", F.col("value").cast("bigint").alias("value"))


# ------------------------------------------------------------ queries

def review_column_roles(spark: SparkSession, data_dir: str,
                        table_names=("product_reviews", "pages", "embeddings", "documents",
                                     "events")) -> DataFrame:
    """The detected text and label column of each named table."""
    rows = []
    for name in table_names:
        df = tables.read_any(spark, data_dir, name)
        text = find_text_column(df)
        rows.append((name, text, find_label_column(df, text)))
    return spark.createDataFrame(rows, "table_name STRING, text_column STRING, label_column STRING")


def review_sentiment_groups(spark: SparkSession, data_dir: str,
                            dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                            split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """Every sampled review with its label and sentiment group."""
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    label = F.col(f"`{a.label_column}`").cast("string") if a.label_column else F.lit(None).cast("string")
    return a.rows.select("review_id", label.alias("label"), "sentiment_group")


def review_overview(spark: SparkSession, data_dir: str,
                    dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                    split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """One row: dataset, sampled rows, columns and the detected text and label columns."""
    return overview_of(_analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED,
                                 rules.SAMPLE_SIZE))


def review_column_summary(spark: SparkSession, data_dir: str,
                          dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                          split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """Profile of every column of the labelled sample."""
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    return column_summary(a.labelled()).drop("_pos")


def review_sentiment_counts(spark: SparkSession, data_dir: str,
                            dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                            split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """How many sampled reviews fall in each sentiment group."""
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    return sentiment_counts_of(a.rows)


def _top(spark, data_dir, dataset_id, split, sizes, top_n=rules.TOP_N) -> DataFrame:
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    return top_terms_of(a, sizes, top_n)


def review_top_words(spark: SparkSession, data_dir: str,
                     dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                     split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """The 30 most frequent words of negative and of positive sampled reviews."""
    return _top(spark, data_dir, dataset_id, split, (1,)).drop("ngram_size")


def review_top_phrases(spark: SparkSession, data_dir: str,
                       dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                       split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """The 30 most frequent two-word phrases of negative and of positive sampled reviews."""
    return _top(spark, data_dir, dataset_id, split, (2,)).drop("ngram_size")


def review_top_terms_by_sentiment(spark: SparkSession, data_dir: str,
                                  dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                                  split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """Top words and phrases of both groups in one table."""
    return _top(spark, data_dir, dataset_id, split, (1, 2))


def review_top_trigrams(spark: SparkSession, data_dir: str,
                        dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                        split: str = rules.DEFAULT_SPLIT, top_n: int = rules.TOP_N) -> DataFrame:
    """The most frequent three-word phrases of negative and of positive sampled reviews."""
    return _top(spark, data_dir, dataset_id, split, (3,), top_n).drop("ngram_size")


def review_preview(spark: SparkSession, data_dir: str,
                   dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                   split: str = rules.DEFAULT_SPLIT, output_dir: str | None = None) -> DataFrame:
    """The first 100 sampled reviews with their sentiment group.

    With ``output_dir`` they are also written as CSV (``sample_rows``) in
    sample order, replacing earlier output.
    """
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    preview = preview_of(a)
    cols = [f"`{c}`" for c in a.columns] + ["sentiment_group"]
    if output_dir is not None:
        sinks.write_csv(preview, f"{output_dir.rstrip('/')}/sample_rows",
                        order_by=["sample_key", "ingested_at"], single_file=True,
                        columns=cols)
    return preview.select(*cols)


def review_chart_series(spark: SparkSession, data_dir: str,
                        dataset_id: str = rules.DEFAULT_REVIEW_DATASET,
                        split: str = rules.DEFAULT_SPLIT) -> DataFrame:
    """The label and value pairs behind the three report charts."""
    a = _analysed(spark, data_dir, dataset_id, split, rules.SAMPLE_SEED, rules.SAMPLE_SIZE)
    return chart_series_of(sentiment_counts_of(a.rows), top_terms_of(a, (2,)))


def review_analysis(spark: SparkSession, data_dir: str,
                    dataset_id: str = rules.DEFAULT_REVIEW_DATASET, split: str = rules.DEFAULT_SPLIT,
                    output_dir: str | None = None, seed: int = rules.SAMPLE_SEED,
                    size: int = rules.SAMPLE_SIZE) -> DataFrame:
    """The whole review job on one split, as one long table: sheet, position, term, count.

    Sheets are ``sentiment_counts`` (term = group, count descending, ties by
    group) and the four term rankings. With ``output_dir`` the job also
    writes the labelled sample once (``_sample``) and builds every output
    from that copy: the report tables (``report/<name>``), the preview CSV
    (``sample_rows``) and the chart series (``charts``). Raises
    ``ValueError`` when the split has no text column.
    """
    sample = review_sample(spark, data_dir, dataset_id, split, seed, size)
    if output_dir is not None:
        out = output_dir.rstrip("/")
        sinks.write_table(sample, f"{out}/_sample")
        sample = spark.read.parquet(f"{out}/_sample")
    a = analyse(sample, dataset_id)
    counts = sentiment_counts_of(a.rows)
    terms = top_terms_of(a, (1, 2))
    sheets = {name: terms.where((F.col("sentiment_group") == g) & (F.col("ngram_size") == n))
              .select("term", "count") for name, g, n in TERM_SHEETS}
    count_rank = F.row_number().over(Window.orderBy(F.col("count").desc(), "sentiment_group"))
    long = counts.select(F.lit("sentiment_counts").alias("sheet"),
                         count_rank.cast("int").alias("position"),
                         F.col("sentiment_group").alias("term"), "count")
    sheet_of = F.concat(F.col("sentiment_group"),
                        F.when(F.col("ngram_size") == 1, F.lit("_words")).otherwise(F.lit("_phrases")))
    long = long.unionByName(terms.select(sheet_of.alias("sheet"), F.col("rank").alias("position"),
                                         "term", "count"))
    if output_dir is None:
        return long
    report = {"overview": overview_of(a),
              "column_summary": column_summary(a.labelled()).drop("_pos"),
              "sentiment_counts": counts.orderBy(F.col("count").desc(), "sentiment_group")}
    for name, g, n in TERM_SHEETS:
        report[name] = sheets[name].orderBy(F.col("count").desc(), "term")
    sinks.write_report(report, f"{out}/report")
    review_preview_rows = preview_of(a)
    sinks.write_csv(review_preview_rows, f"{out}/sample_rows",
                    order_by=["sample_key", "ingested_at"], single_file=True,
                    columns=[f"`{c}`" for c in a.columns] + ["sentiment_group"])
    sinks.write_table(chart_series_of(counts, terms.where(F.col("ngram_size") == 2)),
                      f"{out}/charts")
    sinks.write_table(long, f"{out}/analysis")
    return spark.read.parquet(f"{out}/analysis")
