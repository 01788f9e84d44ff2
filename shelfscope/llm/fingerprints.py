"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest distinct XXH64 values of a text's shingles,
in ascending order. The sketch of several parts together is the ``k`` smallest
of their sketches' values, so parts can be sketched apart and merged in any
order. Two sketches estimate how alike two texts are, how much of one lies in
the other, and how many distinct shingles a text has; up to ``k`` distinct
shingles these are exact, beyond it the error is about 1/sqrt(k).

All of it is Spark column functions. Defined cases: a null, empty or blank text
has an empty sketch, and two empty sketches are alike. A text shorter than a
shingle is one shingle. Case counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import WORD

K = 128
SHINGLE = 5


def _bound(value: Column, function) -> Column:
    """``function`` of a value computed once: a column named in a lambda would be computed for each element."""
    return F.transform(F.array(value), function)[0]


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sketch(text: str | Column, k: int = K, words: int = SHINGLE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending."""
    found = F.regexp_extract_all(F.coalesce(_column(text), F.lit("")), F.lit(f"({WORD})"), F.lit(1))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, words)))).otherwise(
            F.array().cast("array<long>"))

    return F.slice(F.sort_array(F.array_distinct(_bound(found, hashed))), 1, k)


def merged(one: str | Column, other: str | Column, k: int = K) -> Column:
    """The sketch of two sketched parts together."""
    return F.slice(F.sort_array(F.array_union(_column(one), _column(other))), 1, k)


def merged_by(parts: DataFrame, keys: list[str], sketches: str = "sketch", k: int = K) -> DataFrame:
    """One sketch for each key from any number of parts, of which none but the smallest hashes travel."""
    hashes = parts.select(*keys, F.explode(sketches).alias("hash")).distinct()
    order = Window.partitionBy(*keys).orderBy("hash")
    smallest = hashes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(sketches))


def resemblance(one: str | Column, other: str | Column, k: int = K) -> Column:
    """The estimated share of distinct shingles that two texts have in common, 0 to 1."""
    both = F.array_intersect(_column(one), _column(other))
    together = merged(one, other, k)
    return F.when(F.size(together) == 0, 1.0).otherwise(
        F.size(F.array_intersect(together, both)) / F.size(together))


def distinct_shingles(of: str | Column, k: int = K) -> Column:
    """The estimated number of distinct shingles; exact below ``k``."""
    of = _column(of)
    share = (F.element_at(of, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(of) < k, F.size(of).cast("double")).otherwise((k - 1) / share)


def containment(one: str | Column, other: str | Column, k: int = K) -> Column:
    """The estimated share of the first text's distinct shingles that the second one has too, 0 to 1."""
    common = resemblance(one, other, k) * distinct_shingles(merged(one, other, k), k)
    return F.when(F.size(_column(one)) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(one, k)))


def as_text(of: str | Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(_column(of), lambda h: F.lpad(F.hex(h), 16, "0")), "")
