"""Catalog search: match every term against the catalog.

A term matches a catalog row when each white-space-separated word of the
lowercased term occurs in the lowercased dataset id. A usual list of terms is
broadcast and tested against every id in one scan. Long lists go through an
index of the ids' trigrams instead: a term meets only the ids that hold its
rarest trigram, by an equality join, and is then tested in full. Hits are
limited per term with a per-term top-k that is applied before the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope import rules
from shelfscope.functions.text import split_words

# Up to this many terms are compared with every id; more go through the trigram index.
MAX_TERMS = 1_000
# Spark limits rows per term before the shuffle by itself up to this limit.
SPARK_PRE_LIMIT = 1_000


def default_terms(spark: SparkSession, terms=rules.SEARCH_TERMS,
                  hit_limit: int = rules.DEFAULT_HIT_LIMIT) -> DataFrame:
    """A terms table built from a Python list, numbered from 1."""
    rows = [(i + 1, t, hit_limit) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "term_ord BIGINT, term STRING, hit_limit INT")


def grams(text: Column, sizes: tuple[int, ...]) -> Column:
    """The distinct runs of each of ``sizes`` characters in a text."""
    def of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - F.lit(n - 1))
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, n)))

    return F.array_distinct(F.flatten(F.array_compact(F.array(*[of(n) for n in sizes]))))


def ids_by_trigram(ids: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``terms`` (with ``_words``) for each distinct ``_id_lower`` that holds all their words.

    A term whose words are all shorter than three characters is looked up by
    its longest word, so the index holds shorter runs only where terms ask for them.
    """
    longest = F.least(F.lit(3), F.array_max(F.transform("_words", F.length)))
    terms = terms.withColumn("_size", longest)
    sizes = tuple(sorted(r["_size"] for r in terms.select("_size").distinct().collect()))
    if not sizes:
        return ids.join(terms.drop("_size"), F.lit(False))
    index = ids.select("_id_lower").distinct().select(
        "_id_lower", F.explode(grams(F.col("_id_lower"), sizes)).alias("_gram"))
    asked = terms.select("term_ord", "_size", F.explode("_words").alias("_word")).select(
        "term_ord", "_size", F.explode(grams(F.col("_word"), sizes)).alias("_gram")
    ).where(F.length("_gram") == F.col("_size"))
    spread = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_ids"))
    # A run that no id holds is the rarest of all: its term finds nothing.
    rarest = asked.join(spread, "_gram", "left").groupBy("term_ord").agg(
        F.min(F.struct(F.coalesce("_ids", F.lit(0)), "_gram"))["_gram"].alias("_gram"))
    return (index.join(terms.drop("_size").join(rarest, "term_ord"), "_gram")
            .where(F.forall("_words", lambda w: F.col("_id_lower").contains(w))).drop("_gram"))


def catalog_search(catalog: DataFrame, terms: DataFrame | None = None, max_terms: int = MAX_TERMS,
                   id_col: str = "id", order_col: str = "catalog_pos") -> DataFrame:
    """All catalog rows each term finds, limited to the term's ``hit_limit``.

    Returns the catalog columns plus ``term_ord``, ``term`` (as stored) and
    ``hit_rank`` (1 = earliest ``order_col``). A term with no words finds
    nothing. A dataset listed twice can be hit twice by one term. Without
    ``terms`` the library's own list is searched.
    """
    terms = default_terms(catalog.sparkSession) if terms is None else terms
    stats = terms.agg(F.count(F.lit(1)).alias("n"), F.max("hit_limit").alias("m")).first()
    max_limit = int(stats["m"] or 0)
    words = (terms.select("term_ord", "term", "hit_limit", split_words("term").alias("_words"))
             .where(F.size("_words") > 0))
    lowered = catalog.withColumn("_id_lower", F.lower(F.col(id_col)))
    if stats["n"] <= max_terms:
        matched = lowered.join(F.broadcast(words), F.forall("_words", lambda w: F.col("_id_lower").contains(w)))
    else:
        matched = lowered.join(ids_by_trigram(lowered, words), "_id_lower")
    if max_limit > SPARK_PRE_LIMIT:
        # The hits of one term are limited in many tasks first, so that no task gets them all.
        share = Window.partitionBy("term_ord", F.pmod(F.xxhash64(order_col, id_col), F.lit(64)))
        matched = (matched.withColumn("_early", F.row_number().over(share.orderBy(order_col, id_col)))
                   .where(F.col("_early") <= F.col("hit_limit")).drop("_early"))
    rank = F.row_number().over(Window.partitionBy("term_ord").orderBy(order_col, id_col))
    return (matched.withColumn("hit_rank", rank)
            # The literal bound lets Spark keep only the top rows of each
            # term inside every task before shuffling them.
            .where((F.col("hit_rank") <= F.lit(max_limit)) & (F.col("hit_rank") <= F.col("hit_limit")))
            .drop("_words", "_id_lower"))


def first_hit_per_dataset(hits: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Keep the hit of the earliest term, then the earliest hit, per dataset."""
    first = F.row_number().over(Window.partitionBy(key).orderBy("term_ord", "hit_rank"))
    return hits.withColumn("_first", first).where(F.col("_first") == 1).drop("_first")
