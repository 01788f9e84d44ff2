"""Language identification of whole, possibly mixed-language texts.

A word's script narrows the languages it may belong to; character trigrams
give it a score per remaining language; a Viterbi path with a penalty for
every change of language then labels spans of the text.

Defined cases: a null text, an empty one or one without a letter is ``und``
with score 0 and no spans. A language is whatever the training label says;
rows with a null label teach nothing. Without any labelled row every text is
``und``. Repeated rows are judged alike, and ties go to the language that
sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import chunks, documents, remainder, short_batches, text_column

UNKNOWN = "und"
BUCKET_BITS = 17
# Scripts as ranges of code points; letters outside all of them share script 1.
SCRIPTS = (
    ("latin", ((0x41, 0x24F), (0x1E00, 0x1EFF))),
    ("greek", ((0x370, 0x3FF), (0x1F00, 0x1FFF))),
    ("cyrillic", ((0x400, 0x52F),)),
    ("armenian", ((0x530, 0x58F),)),
    ("hebrew", ((0x590, 0x5FF),)),
    ("arabic", ((0x600, 0x6FF), (0x750, 0x77F))),
    ("devanagari", ((0x900, 0x97F),)),
    ("bengali", ((0x980, 0x9FF),)),
    ("tamil", ((0xB80, 0xBFF),)),
    ("thai", ((0xE00, 0xE7F),)),
    ("georgian", ((0x10A0, 0x10FF),)),
    ("kana", ((0x3040, 0x30FF),)),
    ("han", ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF))),
    ("hangul", ((0x1100, 0x11FF), (0xAC00, 0xD7AF))),
)
SPANS = "lang string, score double, span_starts array<int>, span_ends array<int>, span_langs array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """Per hashed trigram and language a log-probability, and which languages use which script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    allowed: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower-case form, and its script (0: not a letter)."""
    lower = np.arange(0x110000, dtype=np.uint32)
    script = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            script[code] = 1
            small = char.lower()
            if small != char and len(small) == 1:
                lower[code] = ord(small)
    for number, (_, ranges) in enumerate(SCRIPTS, 2):
        for first, last in ranges:
            part = script[first:last + 1]
            part[part > 0] = number
    return lower, script


@dataclass
class _Words:
    """Words of some texts: runs of letters, with the hashed trigrams that touch them."""

    starts: np.ndarray    # character offset of each word in the joined texts
    letters: np.ndarray   # letters per word
    scripts: np.ndarray
    grams: np.ndarray     # hashed trigrams, word after word
    offsets: np.ndarray   # where each word's trigrams begin
    docs: np.ndarray      # text number of each word
    begins: np.ndarray    # character offset of each text


def _words(texts: list[str]) -> _Words:
    lower, script = _characters()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    codes = np.frombuffer(("\n".join(texts) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = script[codes]
    letter = scripts > 0
    small = np.where(letter, lower[codes], 0).astype(np.uint32)
    before = np.concatenate([[False], letter[:-1]])
    starts = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(~letter & before)
    at = np.flatnonzero(letter | before)
    one, two = np.maximum(at - 1, 0), np.maximum(at - 2, 0)
    # Letters two back belong to another word where the one between is no letter.
    far = np.where(letter[one], small[two], 0).astype(np.uint32)
    mixed = (small[at] * np.uint32(0x9E3779B1)) ^ (small[one] * np.uint32(0x85EBCA77)) ^ (far * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    grams = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    letters = ends - starts
    offsets = np.concatenate([[0], np.cumsum(letters + 1)[:-1]]).astype(np.int64) if len(starts) else starts
    docs = np.searchsorted(begins, starts, "right") - 1
    return _Words(starts, letters, scripts[starts], grams, offsets, docs, begins)


def learn_languages(docs: DataFrame, text: str = "text", label: str = "lang",
                    sample_docs: int = 2_000) -> LanguageModel:
    """Fit trigram weights on about ``sample_docs`` whole documents of each label.

    The sample is drawn by a hash of the text, so it is the same on every run.
    What reaches the driver is one count per label and distinct hashed trigram.
    """
    short_batches(docs.sparkSession)
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).agg(F.count(F.lit(1))).collect()}
    languages = tuple(sorted(sizes))
    n_scripts = len(SCRIPTS) + 2
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((n_scripts, 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = F.pmod(F.xxhash64(F.col(text)), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("label"):
                for part in chunks(rows["text"]):
                    words = _words(part)
                    for kind, values in (("gram", words.grams), ("script", words.scripts)):
                        found, times = np.unique(values, return_counts=True)
                        yield pd.DataFrame({"label": lang, "kind": kind, "value": found.astype(np.int64), "n": times})

    counted = (known.where(drawn).select(F.col(label).alias("label"), F.col(text).alias("text"))
               .mapInPandas(count, "label string, kind string, value long, n long")
               .groupBy("label", "kind", "value").agg(F.sum("n").alias("n")).toPandas())
    number = {lang: i for i, lang in enumerate(languages)}
    counted["at"] = counted["label"].map(number)
    grams, scripts = (counted[counted["kind"] == kind] for kind in ("gram", "script"))
    seen = np.full((buckets, len(languages)), 0.5)
    seen[grams["value"], grams["at"]] += grams["n"]
    weights = np.log(seen / seen.sum(axis=0))
    # A trigram that the sample hardly holds says little: scores are relative to the mean language.
    weights -= weights.mean(axis=1, keepdims=True)
    by_script = np.zeros((n_scripts, len(languages)))
    by_script[scripts["value"], scripts["at"]] = scripts["n"]
    allowed = by_script >= 0.001 * np.maximum(1, by_script.sum(axis=0))
    return LanguageModel(languages, weights.astype(np.float32), allowed)


def _paths(scores: np.ndarray, docs: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word: most total score, less ``penalty`` for each change within a text."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    lengths = np.diff(np.append(first, len(docs)))
    single = np.add.reduceat(scores, first, axis=0).argmax(axis=1)
    path = np.repeat(single, lengths)
    # Where no stretch of words gains more than half a penalty by leaving the
    # best single language, that language alone is the best path.
    gain = scores - scores[np.arange(len(path)), path][:, None]
    total = np.vstack([np.zeros(gain.shape[1]), np.cumsum(gain, axis=0)])
    far = (np.abs(total).max() + 1) * 2
    drop = np.repeat(np.arange(len(first)) * far, lengths)[:, None]
    lowest = np.minimum.accumulate(total[:-1] - drop, axis=0)
    best = np.maximum.reduceat((total[1:] - drop - lowest).max(axis=1), first)
    mixed = np.flatnonzero(best > penalty / 2)
    if not len(mixed):
        return path
    mixed = mixed[np.argsort(-lengths[mixed], kind="stable")]
    begin, length = first[mixed], lengths[mixed]
    steps = int(length[0])
    active = np.searchsorted(-length, -np.arange(steps), "left")  # texts with more than t words
    value = scores[begin].astype(np.float64)
    came = []
    for t in range(1, steps):
        n = active[t]
        held = value[:n]
        top = held.argmax(axis=1)
        switched = held[np.arange(n), top][:, None] - penalty
        came.append(np.where(held >= switched, np.arange(held.shape[1]), top[:, None]).astype(np.int16))
        value[:n] = np.maximum(held, switched) + scores[begin[:n] + t]
    now = value.argmax(axis=1)
    path[begin + length - 1] = now
    for t in range(steps - 1, 0, -1):
        n = active[t]
        now[:n] = came[t - 1][np.arange(n), now[:n]]
        path[begin[:n] + t - 1] = now[:n]
    return path


def _label(model: LanguageModel, texts: list[str], penalty: float) -> pd.DataFrame:
    out = {"lang": np.full(len(texts), UNKNOWN, object), "score": np.zeros(len(texts)),
           "span_starts": [[] for _ in texts], "span_ends": [[] for _ in texts], "span_langs": [[] for _ in texts]}
    words = _words(texts)
    if len(words.starts) and model.languages:
        scores = np.add.reduceat(model.weights[words.grams], words.offsets, axis=0)
        allowed = model.allowed[words.scripts]
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores.min() - 10 * penalty)
        path = _paths(scores, words.docs, penalty)
        letters = np.zeros((len(texts), len(model.languages)))
        np.add.at(letters, (words.docs, path), words.letters)
        held = letters.sum(axis=1)
        some = held > 0
        names = np.array(model.languages, object)
        out["lang"][some] = names[letters.argmax(axis=1)[some]]
        out["score"][some] = letters.max(axis=1)[some] / held[some]
        new = np.flatnonzero(np.concatenate([[True], (words.docs[1:] != words.docs[:-1]) | (path[1:] != path[:-1])]))
        last = np.append(new[1:], len(path)) - 1
        starts = words.starts[new] - words.begins[words.docs[new]]
        ends = words.starts[last] + words.letters[last] - words.begins[words.docs[last]]
        for doc, start, end, lang in zip(words.docs[new].tolist(), starts.tolist(), ends.tolist(), names[path[new]]):
            out["span_starts"][doc].append(start)
            out["span_ends"][doc].append(end)
            out["span_langs"][doc].append(lang)
    return pd.DataFrame(out)


def language_spans(text: str | Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Struct column with a text's main language, its share of the letters, and the labelled spans.

    Spans are code point offsets, end exclusive. ``penalty`` is the evidence, in
    natural log units, that a change of language must earn.
    """
    return text_column(lambda texts: _label(model, texts, penalty), SPANS, text, most=1_000_000)


def keep_identified(docs: DataFrame, model: LanguageModel, min_share: float = 0.5) -> DataFrame:
    """Documents whose main language covers at least ``min_share`` of their letters.

    A model that learned no language can judge nothing; then all documents stay.
    """
    if not model.languages:
        return docs
    found = language_spans("text", model)
    kept = (found["lang"] != UNKNOWN) & (found["score"] >= min_share)
    return docs.where(kept)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = remainder("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = (docs.select("doc_id", held_out.alias("held_out"), language_spans("text", model).alias("found")))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.size("found.span_langs").cast("long").alias("n_spans"))
