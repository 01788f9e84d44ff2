"""Document rates that give a corpus a wanted mix of domains.

A classifier learned from labelled documents gives every document a posterior
probability for each domain, so a document may belong to several. Non-negative
rates, the expected number of times each document is used, are then fitted by
projected gradient steps until the expected tokens of each domain match their
target shares. A step needs only one sum per domain, and a document's rate
follows from its posteriors and the few steps taken; nothing is kept per document.

Defined cases: a null or empty text has no tokens and the classifier's prior for
its domains. Null labels teach nothing; of several labels of one document, the
smallest counts. Without labels every document keeps rate 1 and no domains; with a single label all belong
to it. Targets of unseen domains can't be met and are shared out among the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import documents, hashed_words, short_batches, stored, text_column
from shelfscope.sources.tables import read_any

# Shares of tokens wanted in the mix, by domain.
TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
FEATURE_BITS = 15


@dataclass(frozen=True)
class Domains:
    """Names, and per hashed word and name a weight; the last row holds the constants."""

    names: tuple[str, ...]
    weights: np.ndarray


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text (text numbers and features, by text), and words per text."""
    hashes, docs = hashed_words(texts)
    found = np.unique((docs << FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1), np.bincount(docs, minlength=len(texts))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _posteriors(weights: np.ndarray, docs: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    """Softmax over the mean weight of a text's words, scaled so that long texts are not overconfident."""
    size = np.sqrt(np.maximum(1, np.bincount(docs, minlength=n)))[:, None]
    sums = np.stack([np.bincount(docs, weights[features, k], n) for k in range(weights.shape[1])], axis=1)
    return _softmax(sums / size + weights[-1])


def learn_domains(docs: DataFrame, labels: DataFrame, most: int = 5_000, rounds: int = 100) -> Domains:
    """Fit domain posteriors on the documents of at most ``most`` rows of labels (doc_id, domain).

    The rows with the smallest hashes of the id are used, so the sample is the
    same on every run. It is small enough to be sent to every task, and the
    driver gets the distinct hashed words of its documents for the regression.
    """
    short_batches(docs.sparkSession)
    sample = (labels.where("domain IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "domain")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_features([text or ""])[1].astype("<u2").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"domain": batch["domain"], "features": found})

    rows = rows.mapInPandas(words, "domain string, features binary").toPandas()
    names = tuple(sorted(rows["domain"].unique()))
    weights = np.zeros(((1 << FEATURE_BITS) + 1, len(names)))
    if len(names) < 2 or not any(rows["features"]):
        return Domains(names, weights)
    found = [np.frombuffer(x, "<u2") for x in rows["features"] if x]
    labels_of = rows["domain"][rows["features"].map(len) > 0].to_numpy()
    lengths = np.array([len(x) for x in found])
    features = np.concatenate(found).astype(np.int64)
    firsts, size = np.cumsum(lengths) - lengths, np.sqrt(lengths)[:, None].astype(np.float32)
    by_feature = np.argsort(features, kind="stable")
    used, groups = np.unique(features[by_feature], return_index=True)
    owners = np.repeat(np.arange(len(found)), lengths)[by_feature]
    truth = labels_of[:, None] == np.array(names)[None, :]
    weights = weights.astype(np.float32)
    mean, square, slope = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):      # gradient descent with adaptive moments
        scores = np.add.reduceat(weights[features], firsts, axis=0) / size + weights[-1]
        missed = (_softmax(scores) - truth) / len(found)
        slope[used] = np.add.reduceat((missed / size)[owners], groups, axis=0)
        slope[-1] = missed.sum(axis=0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights * np.float32(0.9995) - 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return Domains(names, weights.astype(np.float32))


def domain_posteriors(text: str | Column, domains: Domains) -> Column:
    """Struct column: ``n_tokens``, and ``domains`` with the posterior of each domain in the order of its names."""
    def judge(texts: list[str]) -> pd.DataFrame:
        docs, features, tokens = _features(texts)
        posteriors = _posteriors(domains.weights, docs, features, len(texts)) if domains.names else np.zeros((len(texts), 0))
        return pd.DataFrame({"n_tokens": tokens, "domains": list(posteriors)})

    return text_column(judge, "n_tokens long, domains array<double>", text)


def rate_after(steps: list[np.ndarray], domains: str | Column = "domains") -> Column:
    """The rate of a document after the given steps, each a direction over the domains."""
    domains = F.col(domains) if isinstance(domains, str) else domains
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - sum((F.get(domains, F.lit(k)) * F.get(step, F.lit(k)) for k in range(1, len(steps[0]))),
                               F.get(domains, F.lit(0)) * F.get(step, F.lit(0)))))


def fit_rates(judged: DataFrame, names: tuple[str, ...], targets: Mapping[str, float],
              tolerance: float = 0.001, most_steps: int = 40) -> list[np.ndarray]:
    """Steps whose rates bring every domain within ``tolerance`` of its target share of all tokens.

    ``judged`` has n_tokens and domains. The least squares are weighted by the
    inverse second moments of the posteriors, which makes full steps safe and
    leaves few of them. The total number of tokens is kept. Where no rates meet
    the targets, the steps end once they bring less than a hundredth.
    """
    wanted = np.array([float(targets.get(name, 0.0)) for name in names])
    if len(names) < 2 or wanted.sum() <= 0:
        return []
    wanted /= wanted.sum()
    part = [F.col("domains")[k] for k in range(len(names))]
    tokens = F.col("n_tokens")
    pairs = [(a, b) for a in range(len(names)) for b in range(a, len(names))]
    row = judged.agg(F.sum(tokens), *[F.sum(tokens * part[a] * part[b]) for a, b in pairs]).first()
    if not row[0]:
        return []
    moments = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, row[1:]):
        moments[a, b] = moments[b, a] = value / row[0]
    inverse = np.linalg.pinv(moments, rcond=1e-9)
    steps: list[np.ndarray] = []
    errors: list[float] = []
    while len(steps) < most_steps:
        rated = judged.select("n_tokens", "domains", rate_after(steps).alias("rate"))
        held = rated.agg(*[F.sum(tokens * F.col("rate") * p) for p in part]).first()
        missed = np.array(held, float) / row[0] - wanted
        errors.append(float(missed @ inverse @ missed))
        if np.abs(missed).max() <= tolerance or (len(errors) > 5 and errors[-1] > 0.99 * errors[-5]):
            break
        steps.append(inverse @ missed)
    return steps


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Documents of the mix, with ``rate``, how often each is to be used on average.

    Every document with a positive rate is returned; whoever reads the mix draws
    from it by the rate. Columns named ``rate`` and ``domains`` are replaced.
    """
    domains = learn_domains(docs, labels)
    judged = stored(docs.select(domain_posteriors("text", domains).alias("found")).select("found.*"), "domains")
    steps = fit_rates(judged, domains.names, targets)
    return (docs.withColumn("domains", domain_posteriors("text", domains)["domains"])
            .withColumn("rate", rate_after(steps))
            .where("rate > 0"))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels (doc_id, domain): toxic documents, and the others by their quality."""
    labels = read_any(spark, data_dir, "labels")
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor"))
    return labels.select("doc_id", domain.alias("domain"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain posteriors and the fitted rate of every document."""
    docs = documents(spark, data_dir)
    domains = learn_domains(docs, labelled_domains(spark, data_dir))
    judged = stored(docs.select("doc_id", domain_posteriors("text", domains).alias("found")).select("doc_id", "found.*"), "domains")
    steps = fit_rates(judged, domains.names, TARGETS)
    named = [F.get("domains", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(domains.names)]
    return judged.select("doc_id", "n_tokens", *named, rate_after(steps).alias("rate"))
