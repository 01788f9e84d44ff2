"""The attention model must use the order of words, and the frequency score must equal plain counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import attention, scoring

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part".split()


def chained(seed: int, n: int) -> list[str]:
    """Made-up text in which each word is followed by one of two others."""
    rng, at, out = random.Random(seed), seed % len(WORDS), []
    for _ in range(n):
        out.append(WORDS[at])
        at = (3 * at + rng.choice((1, 7))) % len(WORDS)
    return out


def shuffled(words: list[str]) -> list[str]:
    return random.Random(5).sample(words, len(words))


@pytest.fixture(scope="module")
def found(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], scoring.VOCABULARY), "rb") as file:
        ranks = file.read()
    rows = [(i, " ".join(chained(i, 80))) for i in range(300)]
    rows += [(1000 + i, " ".join(chained(1000 + i, 80))) for i in range(20)]
    rows += [(2000 + i, " ".join(shuffled(chained(1000 + i, 80)))) for i in range(20)]
    rows += [(3000, None), (3001, "Unseen  WORDS time"), (3002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return rows, {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") < 1000, ranks).collect()}


def test_unseen_text_scores_better_in_order(found):
    _, scores = found
    in_order, mixed, frequencies = (sum(x) for x in zip(*((scores[1000 + i].score, scores[2000 + i].score, scores[1000 + i].base_score)
                                                          for i in range(20))))
    assert in_order > 0.8 * mixed and in_order > 0.8 * frequencies


def test_frequency_scores_equal_plain_counts(found):
    rows, scores = found
    tokens = {i: [*(text or "").lower().split(), None] for i, text in rows}
    counts = Counter(t for i in tokens if i < 1000 for t in tokens[i])
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        row = scores[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(t in counts for t in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.held_out == (i >= 1000)


def test_every_training_document_is_fitted_to_once(spark, monkeypatch):
    """Fitting is replaced by adding up the texts' characters in one of the weights."""
    def added(scorer, texts, **how):
        bias = scorer.model.weights["bias"] + sum(map(len, texts))
        return replace(scorer, model=replace(scorer.model, weights=scorer.model.weights | {"bias": bias}))

    monkeypatch.setattr(scoring, "fitted", added)
    none = np.zeros(0, np.int64)
    start = scoring.Scorer(0, 0, 0, b"", none, none, none, none, 9, attention.untrained(np.zeros(10)))
    docs = spark.createDataFrame([(i, "a" * (i + 1)) for i in range(200)], "doc_id long, text string").coalesce(1)
    gained = scoring.fit_everywhere(docs, start).model.weights["bias"] - start.model.weights["bias"]
    assert np.allclose(gained, sum(range(1, 201)))
