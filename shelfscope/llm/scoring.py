"""Scores of texts under language models learned from the corpus.

Two scores are given: the smoothed word frequencies of all training documents, and
a causal attention model over subword ids (see ``attention``). The model starts from
the subword frequencies of all training documents and a first fit to a bounded sample.
Then every partition fits it on to its own documents, and the weights of all partitions
are averaged. That is done in rounds, which share out the documents, so the model is
fitted to every training document once.

The most frequent words, a bounded number, are sent to every task with their counts
and subwords. Counts of the rarer ones, however many there are, are joined to the
documents that hold them.

Defined cases: null, empty and blank texts consist of the end mark alone. Repeated
rows are scored alike. Without training documents all words are unknown.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import attention
from shelfscope.llm.common import chunks, documents, hashed_words, remainder, short_batches, stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROUNDS = 2              # of fitting in all partitions, each to its share of the training documents
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


@lru_cache(maxsize=1)
def _sizes(ranks: bytes) -> np.ndarray:
    encoding = _encoding(ranks)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def subwords(ranks: bytes, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that each follow a space, laid end to end, and how many each has.

    All words are encoded in one go: no subword reaches over a space, so the
    subwords' sizes tell which word they belong to.
    """
    ids = np.array(_encoding(ranks).encode_ordinary("".join(f" {word}" for word in words)), np.int64)
    ends = np.cumsum([len(word.encode("utf-8", "replace")) + 1 for word in words])
    owner = np.searchsorted(ends, np.cumsum(_sizes(ranks)[ids]), "left")
    return ids, np.bincount(owner, minlength=len(words)).astype(np.int64)


def _split(texts: list[str]) -> list[bytes]:
    return "\n".join(texts).encode("utf-8", "surrogatepass").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (hash, word, n) over all of a column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in chunks((t for batch in batches for t in batch["text"]), 4_000_000):
            hashes, _ = hashed_words(part)
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            words = _split(part)
            if words:
                yield pd.DataFrame({"hash": found.view(np.int64), "n": n,
                                    "word": [words[i].decode("utf-8", "replace") for i in first.tolist()]})

    short_batches(texts.sparkSession)
    return texts.select("text").mapInPandas(count, "hash long, word string, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Scorer:
    """What tasks need: totals, the frequent words with counts and subwords, and the attention model."""

    total: int
    distinct: int
    docs: int
    ranks: bytes
    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    end: int
    model: attention.Attention


def sampled_texts(training: DataFrame, most: int) -> list[str]:
    """The ``most`` distinct texts with the smallest hashes, however many rows there are or repeat a text."""
    texts = training.where("text <> ''").select("text", F.xxhash64("text").alias("hash"))
    last = texts.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return sorted(r[0] for r in texts.where(F.col("hash") <= last).select("text").distinct().collect()) if last is not None else []


def looked_up(scorer: Scorer, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words among the frequent ones, and which words are frequent."""
    size = len(scorer.hashes)
    at = np.minimum(np.searchsorted(scorer.hashes, hashes), max(0, size - 1))
    return at, scorer.hashes[at] == hashes if size else np.zeros(len(hashes), bool)


def as_ids(scorer: Scorer, texts: list[str], hashes: np.ndarray, docs: np.ndarray, at: np.ndarray,
           known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of texts, each closed by the end mark, laid end to end, and how many each text has."""
    n, size, rare = len(texts), len(scorer.hashes), np.flatnonzero(~known)
    _, first, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
    words = _split(texts) if len(rare) else []
    ids, lengths = subwords(scorer.ranks, [words[i].decode("utf-8", "replace") for i in rare[first].tolist()])
    # One table of subwords: frequent words, the rarer ones here, and the end mark.
    table = np.concatenate([scorer.ids, ids, [scorer.end]]).astype(np.int64)
    sizes = np.concatenate([scorer.lengths, lengths, [1]]).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    entry = at.copy()
    entry[rare] = size + which
    ends = np.searchsorted(docs, np.arange(n), "right")
    entry, owner = np.insert(entry, ends, len(sizes) - 1), np.insert(docs, ends, np.arange(n))
    long = sizes[entry]
    flat = table[np.repeat(starts[entry] - (np.cumsum(long) - long), long) + np.arange(long.sum())]
    return flat, np.bincount(owner, long, n).astype(np.int64)


def fitted(scorer: Scorer, texts: list[str], **how) -> Scorer:
    """The scorer with its model fitted on to texts."""
    hashes, docs = hashed_words(texts)
    ids, lengths = as_ids(scorer, texts, hashes, docs, *looked_up(scorer, hashes))
    return replace(scorer, model=attention.train(scorer.model, ids, lengths, scorer.end, **how))


def fit_everywhere(training: DataFrame, scorer: Scorer) -> Scorer:
    """Fit the model on to all documents (doc_id, text) within their partitions, and average the weights by characters read."""
    names, sizes = list(scorer.model.weights), [w.size for w in scorer.model.weights.values()]
    for number in range(ROUNDS):
        sent = training.sparkSession.sparkContext.broadcast(scorer)

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            here, read = sent.value, 0
            for part in chunks((t for batch in batches for t in batch["text"]), 4_000_000):
                here = fitted(here, part, rate=0.006, batch=256)
                read += sum(map(len, part)) + len(part)
            if read:
                values = np.concatenate([w.ravel() for w in here.model.weights.values()]).astype(float)
                yield pd.DataFrame({"at": np.arange(len(values)), "value": values * read, "read": read})

        share = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        found = share.mapInPandas(fit, "at int, value double, read long").groupBy("at").agg(
            (F.sum("value") / F.sum("read")).alias("value")).toPandas().sort_values("at")["value"].to_numpy(np.float32)
        if len(found):
            parts = np.split(found, np.cumsum(sizes)[:-1])
            weights = {n: p.reshape(scorer.model.weights[n].shape) for n, p in zip(names, parts)}
            scorer = replace(scorer, model=replace(scorer.model, weights=weights))
    return scorer


def learn(training: DataFrame, counts: DataFrame, ranks: bytes, most_words: int = 300_000, sample_docs: int = 500) -> Scorer:
    """Learn from training documents (doc_id, text) and their stored word counts.

    The most frequent words, at most ``most_words``, are sent to the tasks. The
    attention weights are first fitted to ``sample_docs`` distinct texts, then to all.
    """
    docs = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Words of about equal frequency go together, so the driver sees a few hundred groups of any corpus.
    level = F.floor(16 * F.log2("n"))
    least, held = 1 << 30, 0
    for n, words in sorted(map(tuple, counts.groupBy(level.alias("level")).count().collect()), reverse=True):
        if held + words > most_words:
            break
        least, held = n, held + words
    frequent = counts.where(level >= least).toPandas().sort_values("hash", key=lambda h: h.to_numpy().view(np.uint64))
    end = _encoding(ranks).n_vocab

    def by_id(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, lengths = subwords(ranks, batch["word"].tolist())
            n = np.bincount(ids, np.repeat(batch["n"].to_numpy(), lengths)).astype(np.int64)
            yield pd.DataFrame({"id": np.flatnonzero(n), "n": n[n > 0]})

    each = np.zeros(end + 1)
    found = counts.select("word", "n").mapInPandas(by_id, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    each[found["id"]] = found["n"]
    each[end] = docs
    ids, lengths = subwords(ranks, frequent["word"].tolist())
    scorer = Scorer(int(total), int(distinct), docs, ranks, frequent["hash"].to_numpy().view(np.uint64), frequent["n"].to_numpy(),
                    ids, lengths, end, attention.untrained(each))
    return fit_everywhere(training, fitted(scorer, sampled_texts(training, sample_docs), steps=1_500))


def _score(scorer: Scorer, texts: list[str]) -> pd.DataFrame:
    """Per text its words, what the frequent ones add to the frequency score, its rarer words, and the model's score."""
    hashes, docs = hashed_words(texts)
    n = len(texts)
    at, known = looked_up(scorer, hashes)
    logs = np.where(known, np.log10(scorer.counts[at] + 1.0), 0.0) if len(scorer.hashes) else np.zeros(len(hashes))
    rare = np.flatnonzero(~known)
    score = attention.log_probabilities(scorer.model, *as_ids(scorer, texts, hashes, docs, at, known), scorer.end)
    cuts = np.searchsorted(docs[rare], np.arange(1, n))
    return pd.DataFrame({"n_words": np.bincount(docs, minlength=n), "n_known": np.bincount(docs, known, n).astype(np.int64),
                         "logs": np.bincount(docs, logs, n), "rare": np.split(hashes[rare].view(np.int64), cuts) if n else [],
                         "score": score / np.log(10)})


def score_documents(docs: DataFrame, trains: Column, ranks: bytes) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), learned from the rows where ``trains`` holds."""
    training = docs.where(trains).select("doc_id", "text")
    counts = stored(word_counts(training), "word-counts")
    scorer = learn(training, counts, ranks)
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                rows = batch.iloc[at:at + len(part)].drop(columns="text").reset_index(drop=True)
                yield pd.concat([rows, _score(sent.value, part)], axis=1)
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select("doc_id", (~trains).alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
    scored = stored(numbered.mapInPandas(
        score, f"doc_id {kind}, held_out boolean, row long, n_words long, n_known long, logs double, rare array<long>, score double"), "scores")
    rare = scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "n"), "hash")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count(F.lit(1)).alias("n_more"))
    tokens = scorer.total + scorer.docs
    words = scorer.distinct + (1 if scorer.docs else 0)
    base = (F.col("logs") + F.coalesce("more", F.lit(0.0)) + float(np.log10(scorer.docs + 1))
            - (F.col("n_words") + 1) * float(np.log10(tokens + words + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("n_more", F.lit(0)) + int(scorer.docs > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both scores of every document, learned from six of seven folds; the vocabulary's folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return score_documents(documents(spark, data_dir), remainder("doc_id", 7) != 2, ranks)
