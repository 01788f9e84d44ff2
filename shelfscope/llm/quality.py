"""Line-first cleaning of documents, in Spark's own functions.

Every line is judged by itself: it must end a sentence or hold several, must not
be a row of navigation links, and must not hold a boilerplate phrase. Lines that fail are
removed, and a document that loses too much of its text with them is rejected.
Word and repetition statistics of the whole text decide before that.

Defined cases: a null, empty or blank text has no words and is rejected. Lines
without a word are neither kept nor lost. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import WORD, documents

# The end of a line that closes a sentence, with quotes and brackets after it.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
# The end of a sentence within a line.
SENTENCE_BREAK = r"""[.!?…。！？]["'”’»)\]]*[\x20\x09-\x0D]"""
# Separators between links, as words of their own.
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|•·»›>/]+(?![^\x20\x09-\x0D])"
# Phrases that sites repeat on every page.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "javascript is disabled", "lorem ipsum", "licensed under the", "sign up for our",
               "subscribe to our", "powered by")
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of 8 that occur twice or more, the first occurrence included."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def places(ordered: Column) -> Column:
            again = F.transform(ordered, lambda w, i: F.when(
                F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
                | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)), w["at"]))
            return F.sort_array(F.filter(again, lambda at: at.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        summed = F.aggregate(_let(placed, places), start, lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(summed["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)),
                                                 lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) >= WINDOW, _let(windows, covered)).otherwise(F.lit(0))


def word_statistics(text: Column) -> Column:
    """Struct: words, their characters, symbols, repeated lines and words in repeated passages."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))).alias("words"))


def line_passes(line: Column, max_separators: float = 0.2) -> Column:
    """Whether a line is running text: closed or several sentences, no row of links, no boilerplate phrase."""
    sentences = line.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(SENTENCE_BREAK)) >= 2)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = separators > F.regexp_count(line, F.lit(WORD)) * max_separators
    phrase = F.lower(line).rlike("|".join(BOILERPLATE))
    return sentences & ~navigation & ~phrase


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail."""
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), line_passes), "\n")


def judge_documents(docs: DataFrame, max_lost: float = 0.5, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Rows with doc_id, the statistics, ``clean_text``, ``lost`` (share of characters removed) and ``kept``."""
    judged = docs.select("doc_id", word_statistics(F.col("text")).alias("s"), clean_lines(F.col("text")).alias("clean_text"))
    left = F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", ""))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    return (judged.select("doc_id", "s.words.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines",
                          "s.words.n_repeat_words", "clean_text")
            .withColumn("lost", F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(F.lit(0.0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
