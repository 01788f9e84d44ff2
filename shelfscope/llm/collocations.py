"""Collocations: phrases of two to five words that occur far more often together than apart.

Counts come from stripes. A prefix keys a counter of the words that follow it,
tasks build such counters of their own texts, and those of one prefix are added
element by element. A merged stripe gives the phrases that extend its prefix
and the largest extension, which tells whether a longer phrase replaces it.

Prefixes grow by one word a pass. A phrase can't occur more often than its
parts, so a pass counts only where both parts of a phrase are frequent. Tasks
learn that from a bit table of fixed size; a wrong bit costs a few more counts
and changes no result. How often a prefix occurs in all is known from the pass
before. The stripe of a common prefix is cut into shards by the following word,
so no task adds up all that follows "the".
Many short stripes travel in one row; there are as many such rows as the number
of words asks for, so that a task merges about the same at every corpus size.

Defined cases: a null text has no words, a null language counts as ``und``.
Repeated rows count each time. An empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import BASE, INVERSE, documents, powers, short_batches, stored

LONGEST = 5
SHARDS = 16
HELD = 250_000                       # words a task counts before it passes them on
CHARACTERS = 8_000_000               # text a task turns into stripes at once
STRETCH = 250_000
BUCKET = 1_000_000                   # words whose stripes are merged together
FILTER_BITS = 27                     # 16 MB, sent to every worker
MERGED = ["lang", "prefix", "extensions"]
MIX = np.uint64(0xD6E8FEB86659FD93)
_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def pieces(text: str | None) -> bytes:
    """A text with A-Z in lower case and a line end for every mark that ends a piece."""
    return (text or "").encode().lower().translate(_PIECES)


class Words:
    """The words of some texts as arrays: where each lies, its piece, and a hash of it and its language."""

    def __init__(self, langs: Iterable[str], texts: list[bytes]):
        self.langs, self.data = list(langs), b"\n" + b"\n".join(texts) + b"\n"
        parts, at = [], 0
        while at < len(self.data) - 1:  # short stretches fit a core's cache
            end = self.data.find(b"\n", min(at + STRETCH, len(self.data) - 1))
            parts.append(self._stretch(at, end + 1))
            at = end
        self.starts, self.ends, hashes = (np.concatenate(p) for p in zip(*parts))
        self.piece = np.cumsum(np.frombuffer(self.data, np.uint8) == 10, dtype=np.int32)[self.starts]
        begins = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
        self.text = np.searchsorted(begins, self.starts, "right") - 1
        seeds = {lang: int.from_bytes(lang.encode(), "big") % (1 << 61) for lang in set(self.langs)}
        hashes += np.array([seeds[lang] for lang in self.langs], np.uint64)[self.text] * MIX
        self.hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX

    def _stretch(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the words between two line ends, each hash read off one running sum."""
        data = np.frombuffer(self.data, np.uint8)[begin:end]
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        return starts + begin, ends + begin, (sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]

    def phrases(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on, 0 where the piece ends before."""
        out = np.zeros(len(self.hashes), np.uint64)
        last = len(out) - size + 1
        if last > 0:
            for k in range(size):
                out[:last] = (out[:last] ^ (out[:last] >> np.uint64(29))) * MIX + self.hashes[k:last + k]
            out[:last][self.piece[:last] != self.piece[size - 1:]] = 0
        return out

    def string(self, at: int, size: int = 1) -> str:
        found = self.data[self.starts[at]:self.ends[at + size - 1]]
        return (b" ".join(found.split()) if size > 1 else found).decode()


def bit_table(phrases: DataFrame, size: int, bits: int = FILTER_BITS) -> bytes:
    """A table of 2**bits bits, set where rows (lang, phrase) of ``size`` words hash to; more rows don't enlarge it."""
    def places(batches):
        for batch in batches:
            found = Words(batch["lang"], [p.encode() for p in batch["phrase"]]).phrases(size)
            yield pd.DataFrame({"at": (found[found > 0] >> np.uint64(64 - bits)).astype(np.int64) + 1})

    parts = (phrases.select("lang", "phrase").mapInPandas(places, "at long")
             .groupBy(F.bitmap_bucket_number("at").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    table = bytearray((1 << bits) // 8)
    for part in parts:
        table[(part["part"] - 1) * len(part["bits"]):part["part"] * len(part["bits"])] = part["bits"]
    return bytes(table)


def common_prefixes(phrases: DataFrame, size: int, total: int, share: int = 10_000) -> np.ndarray:
    """Hashes of the phrases that make up over one ``share``-th of all words each; there can't be more than ``share``."""
    rows = phrases.where(F.col("n") * share > total).select("lang", "phrase").collect()
    return Words([r["lang"] for r in rows], [r["phrase"].encode() for r in rows]).phrases(size)[::size]


def followers(words: Words, size: int, table: np.ndarray, common: np.ndarray, buckets: int) -> pd.DataFrame:
    """The stripes of some texts, gathered into rows by language and a hash of the prefix.

    Only prefixes in the bit table count, with next words that end a phrase in
    it. A stripe is written as ``prefix,words seen once,word:count ...`` and a
    ``;`` parts stripes: words hold none of these marks. A common prefix has a
    stripe for each shard.
    """
    heads = words.phrases(size)
    at = heads >> np.uint64(64 - (8 * len(table) - 1).bit_length())
    known = np.append((heads > 0) & (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0),
                      np.zeros(size, bool))
    first = np.flatnonzero(known[:-1] & known[1:])
    first = first[words.piece[first + size] == words.piece[first]]
    if not len(first):
        return pd.DataFrame(columns=["lang", "bucket", "stripes"])
    after = first + size
    following = words.hashes[after]
    _, some, counts = np.unique((heads[first] ^ (heads[first] >> np.uint64(31))) * MIX + following,
                                return_index=True, return_counts=True)
    shard = np.where(np.isin(heads[first[some]], common), following[some] % np.uint64(SHARDS), np.uint64(0))
    key = heads[first[some]] ^ (shard << np.uint64(60))
    bucket = (key >> np.uint64(1)).astype(np.int64) % buckets
    lang = words.text[first[some]]
    names = {name: i for i, name in enumerate(dict.fromkeys(words.langs))}
    lang = np.array([names[name] for name in words.langs])[lang]
    order = np.lexsort([counts == 1, key, bucket, lang])
    some, counts, key, bucket, lang = some[order], counts[order], key[order], bucket[order], lang[order]
    first, after = first[some], after[some]
    nexts = [words.string(a) for a in after.tolist()]
    begins = np.append(0, np.flatnonzero(np.diff(key) != 0) + 1)
    singles = (begins + np.add.reduceat(counts > 1, begins, dtype=np.int64)).tolist()
    numbers, found = counts.tolist(), defaultdict(list)
    rows = zip(lang[begins].tolist(), bucket[begins].tolist(), first[begins].tolist(), begins.tolist(), singles,
               np.append(begins[1:], len(first)).tolist())
    for row_lang, row_bucket, at, begin, single, end in rows:
        more = " ".join([f"{word}:{n}" for word, n in zip(nexts[begin:single], numbers[begin:single])])
        found[row_lang, row_bucket].append(f"{words.string(at, size)},{' '.join(nexts[single:end])},{more}")
    names = list(names)
    return pd.DataFrame([(names[k], b, ";".join(stripes)) for (k, b), stripes in found.items()],
                        columns=["lang", "bucket", "stripes"])


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, phrase, n) for every word: the stripe of the empty prefix."""
    def count(batches):
        counts, held = defaultdict(Counter), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts[lang].update(pieces(text).split())
            if sum(map(len, counts.values())) >= HELD:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    def rows(counts):
        for lang, counter in counts.items():
            yield pd.DataFrame([(lang, word.decode(), n) for word, n in counter.items()], columns=["lang", "phrase", "n"])

    return (docs.mapInPandas(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def stripes(docs: DataFrame, size: int, bits: bytes, common: np.ndarray, least: int, buckets: int) -> DataFrame:
    """Merged stripes of the frequent prefixes of ``size`` words that a longer phrase begins with.

    Rows (lang, prefix, extensions), for common prefixes up to one for each
    shard; ``extensions`` holds the following words (word, n) that make a phrase
    with ``least`` occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches):
        table, langs, texts, held = np.frombuffer(shared.value, np.uint8), [], [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                langs.append(lang)
                texts.append(pieces(text))
                held += len(texts[-1])
                if held >= CHARACTERS:
                    yield followers(Words(langs, texts), size, table, common, buckets)
                    langs, texts, held = [], [], 0
        if texts:
            yield followers(Words(langs, texts), size, table, common, buckets)

    def merge(batches):
        key, merged = None, defaultdict(Counter)
        for batch in batches:
            done = []
            for lang, bucket, packed in zip(batch["lang"], batch["bucket"], batch["stripes"]):
                if (lang, bucket) != key:
                    done.extend(summed(key, merged))
                    key, merged = (lang, bucket), defaultdict(Counter)
                for stripe in packed.split(";"):
                    prefix, once, more = stripe.split(",")
                    counter = merged[prefix]
                    if once:
                        counter.update(once.split(" "))
                    for pair in more.split(" ") if more else ():
                        word, n = pair.split(":")
                        counter[word] += int(n)
            yield pd.DataFrame(done, columns=MERGED)
        yield pd.DataFrame(list(summed(key, merged)), columns=MERGED)

    def summed(key, merged):
        for prefix, stripe in merged.items():
            extensions = [{"word": word, "n": n} for word, n in stripe.items() if n >= least]
            if extensions:
                yield key[0], prefix, extensions

    return (docs.mapInPandas(count, "lang string, bucket long, stripes string")
            .repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
            .mapInPandas(merge, "lang string, prefix string, extensions array<struct<word string, n long>>"))


def ranked(scored: DataFrame, top: int, salts: int = 256) -> DataFrame:
    """The first ``top`` phrases of each language; a language's phrases are first cut down in ``salts`` parts."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(salts))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))


def collocations(docs: DataFrame, least: int = 100, top: int = 2_000) -> DataFrame:
    """The best phrases of each language in rows (lang, text).

    A phrase with ``a`` occurrences is cut after each of its words. With l and
    r occurrences of the two parts among n words, a cut scores
    floor(1000 * a * n / (l * r)), and the phrase has its lowest score. Phrases
    inside a longer one that occurs as often are left out.
    """
    short_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent, merged = stored(words.where(F.col("n") >= least), "frequent-words"), []
    for size in range(1, LONGEST):
        common = common_prefixes(frequent, size, total)
        found = stored(stripes(docs, size, bit_table(frequent, size), common, least, 1 + total // BUCKET), f"stripes-{size}")
        totals = frequent.select("lang", F.col("phrase").alias("prefix"), F.col("n").alias("total"))
        merged.append(totals.unionByName(found, allowMissingColumns=True))
        frequent = found.select("lang", "prefix", F.inline("extensions")).select(
            "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "n")
    return ranked(scores(reduce(DataFrame.unionByName, merged), words.groupBy("lang").agg(F.sum("n").alias("n"))), top)


def scores(merged: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) for the phrases in merged stripes that no longer one replaces."""
    prefixes = merged.groupBy("lang", "prefix").agg(
        F.sum("total").alias("total"), F.max(F.array_max(F.transform("extensions", lambda e: e["n"]))).alias("longer"))
    found = merged.select("lang", "prefix", F.inline("extensions")).select(
        "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.col("n").alias("a"))
    before = found.groupBy("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase")).agg(
        F.max("a").alias("before"))
    kept = (found.join(prefixes.select("lang", F.col("prefix").alias("phrase"), "longer"), ["lang", "phrase"], "left")
            .join(before, ["lang", "phrase"], "left")
            .where("coalesce(greatest(longer, before), 0) < a").select("lang", "phrase", "a"))
    cuts = kept.withColumn("words", F.size(F.split("phrase", " "))).withColumn(
        "cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("head"),
                       F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"))
    parts = (cuts.join(prefixes.select("lang", F.col("prefix").alias("head"), F.col("total").alias("l")), ["lang", "head"])
             .join(prefixes.select("lang", F.col("prefix").alias("rest"), F.col("total").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    # Products pass 64 bits: decimals of 38 digits hold them, and DIV drops the fraction exactly.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    return (parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(documents(spark, data_dir)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
