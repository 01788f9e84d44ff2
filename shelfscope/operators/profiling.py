"""Table profiling: column summaries, display widths and column roles.

A profile's counts are one aggregation over the table (every column's figures
in the same pass) reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import rules
from shelfscope.sources.versions import summaries_by_file


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _present(c: Column, dt: T.DataType) -> Column:
    """The value with NaN treated as missing."""
    return F.when(~F.isnan(c), c) if _is_float(dt) else c


def _comparable(c: Column, dt: T.DataType) -> Column:
    """A short form of the value that distinct counting can compare by content.

    Texts longer than a digest are counted by their SHA-256, so that whole
    texts are not shuffled; no shorter text can equal one of these digests.
    """
    s = dt.simpleString()
    if "map<" in s or "variant" in s:
        c, s = F.to_json(c), "string"
    return F.when(F.length(c) < 64, c).otherwise(F.sha2(c, 256)) if s == "string" else c


def _percent(part: Column, rows: Column) -> Column:
    """100 * part / rows, rounded half-to-even to 2 places; 0 for no rows."""
    return F.when(rows == 0, F.lit(0.0)).otherwise(
        F.rint(part.cast("double") / rows.cast("double") * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0))


def column_summary(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: dtype, non_null, missing, missing_pct, unique_values.

    ``dtype`` is Spark's short type name. NaN counts as missing.
    ``missing_pct`` is 100 * missing / rows rounded half-to-even to 2
    places (0 for an empty table). ``unique_values`` counts distinct
    non-null values, nested values compared by content. Each column's distinct
    values are counted apart, so a row is never copied once per column and a
    columnar source reads one column at a time. ``approx`` takes a
    HyperLogLog++ estimate with relative standard deviation ``rsd`` instead,
    for all columns in one pass.
    """
    fields = df.schema.fields
    values = [_present(F.col(f"`{f.name}`"), f.dataType) for f in fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (f, c) in enumerate(zip(fields, values)):
        distinct = F.approx_count_distinct(_comparable(c, f.dataType), rsd) if approx else F.lit(0)
        aggs += [F.count(c).alias(f"_n{i}"), distinct.alias(f"_u{i}")]
    stats = df.agg(*aggs)
    rows = F.col("_rows")
    structs = []
    for i, f in enumerate(fields):
        non_null = F.col(f"_n{i}")
        missing = rows - non_null
        structs.append(F.struct(
            F.lit(i + 1).alias("_pos"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            non_null.cast("bigint").alias("non_null"),
            missing.cast("bigint").alias("missing"),
            _percent(missing, rows).alias("missing_pct"),
            F.col(f"_u{i}").cast("bigint").alias("unique_values"),
        ))
    summary = stats.select(F.inline(F.array(*structs)))
    if approx:
        return summary
    counted = [df.select(_comparable(c, f.dataType).alias("_value")).where("_value is not null").distinct()
               .agg(F.count(F.lit(1)).alias("unique_values")).select(F.lit(i + 1).alias("_pos"), "unique_values")
               for i, (f, c) in enumerate(zip(fields, values))]
    # One row for each column of the table.
    return (summary.drop("unique_values").join(F.broadcast(reduce(DataFrame.unionByName, counted)), "_pos")
            .select(*summary.columns))


def profile_by_file(spark: SparkSession, table: str, store: str) -> DataFrame:
    """:func:`column_summary` with estimated distinct counts, of which only new files of a table are profiled.

    Each file leaves its counts and a mergeable HLL sketch for every column in ``store``.
    """
    fields = spark.read.parquet(table).schema.fields

    def sketched(rows: DataFrame) -> DataFrame:
        values = [_present(F.col(f"`{f.name}`"), f.dataType) for f in fields]
        return rows.groupBy("file").agg(F.count(F.lit(1)).alias("_rows"), *[
            a for i, (f, c) in enumerate(zip(fields, values)) for a in (
                F.count(c).alias(f"_n{i}"),
                F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(_comparable(c, f.dataType))), 14).alias(f"_s{i}"))])

    kept = summaries_by_file(spark, table, store, sketched)
    whole = kept.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"), *[
        a for i in range(len(fields)) for a in (F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}"),
                                                F.hll_union_agg(f"_s{i}").alias(f"_s{i}"))])
    return whole.select(F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("_pos"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
        F.col(f"_n{i}").alias("non_null"), (F.col("_rows") - F.col(f"_n{i}")).alias("missing"),
        _percent(F.col("_rows") - F.col(f"_n{i}"), F.col("_rows")).alias("missing_pct"),
        F.coalesce(F.hll_sketch_estimate(f"_s{i}"), F.lit(0)).alias("unique_values"))
        for i, f in enumerate(fields)])))


def column_widths(df: DataFrame, cap: int = rules.MAX_COLUMN_WIDTH) -> DataFrame:
    """Display width per column: longest rendered value or header, plus 2, capped.

    A value's length is the character count of its text form; empty
    strings, nulls, zeros and false are skipped as blank cells.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            shown = F.when(c != F.lit(""), c)
        elif isinstance(f.dataType, T.BooleanType):
            shown = F.when(c, F.lit("True"))
        elif isinstance(f.dataType, T.NumericType):
            shown = F.when(c != F.lit(0), c.cast("string"))
        else:
            shown = c.cast("string")
        aggs.append(F.max(F.length(shown)).alias(f"_w{i}"))
    if not aggs:
        return df.sparkSession.createDataFrame([], "position INT, column_name STRING, width INT")
    stats = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        longest = F.greatest(F.coalesce(F.col(f"_w{i}"), F.lit(0)), F.lit(len(f.name)))
        structs.append(F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.least(longest + F.lit(2), F.lit(cap)).cast("int").alias("width"),
        ))
    return stats.select(F.inline(F.array(*structs)))


def find_text_column(df: DataFrame, candidates=rules.TEXT_COLUMN_CANDIDATES) -> str | None:
    """The text column: first candidate name present, else the longest string column.

    The fallback ranks string columns by mean text length, a null counting as
    the 4 characters of 'None'; the leftmost column wins a tie. It runs one
    aggregation and brings back a single row.
    """
    for name in candidates:
        if name in df.columns:
            return name
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return None
    none_text = F.lit("None")
    means = df.agg(*[F.avg(F.length(F.coalesce(F.col(f"`{n}`"), none_text))).alias(f"_m{i}")
                     for i, n in enumerate(strings)]).first()
    best, best_mean = None, None
    for i, name in enumerate(strings):
        mean = means[f"_m{i}"]
        mean = -1.0 if mean is None else mean
        if best_mean is None or mean > best_mean:
            best, best_mean = name, mean
    return best


def find_label_column(df: DataFrame, text_column: str | None,
                      candidates=rules.LABEL_COLUMN_CANDIDATES) -> str | None:
    """The label column: first candidate name present other than the text column."""
    for name in candidates:
        if name in df.columns and name != text_column:
            return name
    return None
