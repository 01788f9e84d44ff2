"""Bottom-k sketches against the shingle sets they stand for."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shelfscope.llm import fingerprints as fp


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_short_texts_are_compared_exactly(spark):
    texts = [None, "", " \n", "one", "one two three four five", "one two three four five six", "a b c d e f g h",
             "a b c d e f g x", "A b c d e f g h", "one\ttwo\nthree four  five"]
    pairs = spark.createDataFrame([(a, b, 3) for a in texts for b in texts], "a string, b string, sketch int")
    rows = pairs.select("a", "b", fp.resemblance(fp.sketch("a"), fp.sketch("b")).alias("near"),
                        fp.containment(fp.sketch("a"), fp.sketch("b")).alias("within"),
                        fp.distinct_shingles(fp.sketch("a")).alias("n")).collect()
    for r in rows:
        a, b = shingles(r.a), shingles(r.b)
        assert r.n == len(a)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9
        assert abs(r.within - (len(a & b) / len(a) if a else 1.0)) < 1e-9


def test_long_texts_are_estimated_and_parts_merge(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(50_000)}" for _ in range(30_000)]
    one, other = " ".join(words[:20_000]), " ".join(words[10_000:])
    row = spark.createDataFrame([(one, other)], "a string, b string").select(
        fp.sketch("a", 400).alias("a"), fp.sketch("b", 400).alias("b")).select(
        fp.resemblance("a", "b", 400).alias("near"), fp.containment("a", "b", 400).alias("within"),
        fp.distinct_shingles("a", 400).alias("n"), fp.merged("a", "b", 400).alias("both"), "a").first()
    assert abs(row.near - 1 / 3) < 0.1 and abs(row.within - 1 / 2) < 0.12 and abs(row.n - 20_000) < 3_000
    assert row.a == sorted(set(row.a)) and len(row.a) == 400
    parts = spark.createDataFrame([(1, one), (1, other), (2, "a b"), (2, None), (2, "a b")], "k int, t string")
    merged = {r.k: r.sketch for r in fp.merged_by(parts.select("k", fp.sketch("t", 400).alias("sketch")), ["k"], k=400).collect()}
    assert merged[1] == row.both and len(merged[2]) == 1


def test_equal_texts_have_equal_fingerprints(spark):
    df = spark.range(6).select(F.concat(F.lit("same words in each text "), F.col("id") % 2).alias("t"))
    found = df.select("t", fp.as_text(fp.sketch("t")).alias("mark")).distinct().collect()
    assert len(found) == 2 and len({r.mark for r in found}) == 2 and {len(r.mark) for r in found} == {32}
