"""Collocations equal a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shelfscope.llm import collocations as c

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOW)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, n in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if n >= found.get(q[i:i + k], n + 1)}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(docs, **options):
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(tuple(r) for r in c.collocations(docs, **options).select(*columns).collect())


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(11)
    words = ["the", "The", "New", "york", "city", "of", "ÉTÉ", "été", "don't", "日本", "a b", "x" * 300]
    phrases = ["new york city council", "de de de de de de", "of the", "été  new\tyork"]
    rows = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(words if rng.random() < 0.7 else phrases) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "\x0b"])
        for _ in range(rng.randint(0, 120)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " ,.\n "), (None, None), ("en", "new york city " * 7_000)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    for least, top in ((20, 2_000), (5, 7)):
        want = expected(rows, least, top)
        assert len(want) > 10 and found(docs, least=least, top=top) == want


def test_scores_beyond_64_bits_are_exact(spark):
    n, a = 9_000_000_000_000, 7_000_000_000_001
    merged = spark.createDataFrame(
        [("en", "a", a + 5, [{"word": "b", "n": a}]), ("en", "b", a + 3, [])],
        "lang string, prefix string, total long, extensions array<struct<word string, n long>>")
    row = c.scores(merged, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * a * n // ((a + 5) * (a + 3))


def test_tables_without_phrases_give_none(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert found(docs) == []
    assert found(spark.createDataFrame([(None, None), ("en", "one two")], "lang string, text string"), least=2) == []


def test_only_words_that_can_extend_a_phrase_travel(spark):
    frequent = spark.createDataFrame([("en", "new"), ("en", "york"), ("en", "of")], "lang string, phrase string")
    table = np.frombuffer(c.bit_table(frequent, 1), np.uint8)
    words = c.Words(["en", "en", "fr"], [c.pieces(t) for t in ("New York, of new york hall new", "york. of", "new york")])
    found = c.followers(words, 1, table, np.zeros(0, np.uint64), 1)
    assert found["lang"].tolist() == ["en"]
    assert sorted(found["stripes"][0].split(";")) == ["new,,york:2", "of,new,"]
