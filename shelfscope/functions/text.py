"""Text column functions: cleaning, list joining, card fields and words.

All of them build built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import rules

# The 29 characters Python's str.strip() removes: tab to carriage return,
# the four information separators, next-line and every Unicode separator.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (the full Unicode set, not only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Null to '', each line feed to one space, white space stripped at both ends."""
    return strip_ws(F.translate(F.coalesce(_col(c).cast("string"), F.lit("")), "\n", " "))


def shorten_text(c: Column | str, max_chars: int = rules.DESCRIPTION_MAX_CHARS) -> Column:
    """clean_text, then text longer than ``max_chars`` is cut, stripped and given '...'."""
    text = clean_text(c)
    cut = F.concat(strip_ws(F.substring(text, 1, max_chars)), F.lit("..."))
    return F.when(F.length(text) <= max_chars, text).otherwise(cut)


def join_list(c: Column | str, max_items: int = rules.LIST_MAX_ITEMS) -> Column:
    """First ``max_items`` items joined by ', '; a null item prints 'None', a null list ''."""
    return F.coalesce(F.array_join(F.slice(_col(c), 1, max_items), ", ", "None"), F.lit(""))


def parse_card(c: Column | str) -> Column:
    """Parse card metadata JSON into a VARIANT; broken JSON gives NULL."""
    return F.try_parse_json(_col(c))


def card_field(card: Column, key: str, max_items: int = rules.LIST_MAX_ITEMS) -> Column:
    """Render one card field as text.

    ``card`` is a VARIANT (see :func:`parse_card`). A list gives its first
    ``max_items`` items joined by ', ' (a null item prints 'None'); a string
    gives itself; a number or boolean its JSON text. A missing key, a JSON
    null, a card that is not an object or that did not parse gives ''.
    Keys are case-sensitive.
    """
    path = f"$.{key}"
    value = F.try_variant_get(card, path, "variant")
    as_list = F.try_variant_get(card, path, "array<string>")
    as_text = F.try_variant_get(card, path, "string")
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(""))
            .when(as_list.isNotNull(), join_list(as_list, max_items))
            .otherwise(F.coalesce(as_text, F.lit(""))))


def card_values(card: Column, key: str) -> Column:
    """All values of one card field as an array of distinct non-null strings.

    A list contributes its items, a string itself, anything else nothing.
    """
    path = f"$.{key}"
    value = F.try_variant_get(card, path, "variant")
    as_list = F.try_variant_get(card, path, "array<string>")
    is_string = F.schema_of_variant(value) == F.lit("STRING")
    single = F.when(is_string, F.array(F.try_variant_get(card, path, "string")))
    values = F.coalesce(as_list, single, F.array().cast("array<string>"))
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))


def is_truthy_flag(c: Column | str) -> Column:
    """A flag is set unless its lowercased text is null, '' or 'false'."""
    text = F.lower(_col(c).cast("string"))
    return F.coalesce(~text.isin("", "false"), F.lit(False))


def words(c: Column | str, stopwords: Iterable[str] = rules.STOPWORDS,
          pattern: str = rules.WORD_PATTERN) -> Column:
    """Words of a text: runs matching ``pattern`` in the lowercased text, minus stopwords.

    Order and repeats are kept; a null text gives an empty list.
    """
    found = F.regexp_extract_all(F.lower(_col(c).cast("string")), F.lit(pattern), 0)
    stop = sorted(set(stopwords))
    kept = F.filter(found, lambda w: ~w.isin(*stop)) if stop else found
    return F.coalesce(kept, F.array().cast("array<string>"))


def ngrams(word_list: Column | str, n: int) -> Column:
    """Every run of ``n`` adjacent words joined by one space; empty when too short.

    Pass a column that already holds the word list: the list is referenced
    once per element and should not be recomputed.
    """
    w = _col(word_list)
    if n == 1:
        return w
    grams = F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)),
                        lambda i: F.array_join(F.slice(w, i, n), " "))
    return F.when(F.size(w) >= n, grams).otherwise(F.array().cast("array<string>"))


def split_words(c: Column | str) -> Column:
    """Lowercased text split on runs of white space, empty pieces dropped."""
    parts = F.split(F.lower(_col(c)), f"{WHITESPACE_CLASS}+")
    return F.filter(parts, lambda p: p != F.lit(""))
