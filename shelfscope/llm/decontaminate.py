"""Documents that hold benchmark items, by greedy string tiling.

Runs of ``shortest`` shared words are the seeds that pair a text with an item.
A pair is then tiled: the longest run of words that both still have unmarked is
found by running Karp-Rabin hashes and marked, again and again, until no run of
``shortest`` words is left. The share of the item's words under tiles counts,
whatever their order, so an item with its sentences rearranged is still found.

The benchmark is sent to the tasks in slices of bounded size, one pass over the
documents for each slice; texts are never moved between tasks.

Defined cases: null and empty texts hold nothing. Items that are null or have
fewer than ``shortest`` words are too short to tell from chance and match
nothing; without items every document is clean. Repeated documents are judged
alike; of items with one text, each is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import BASE, INVERSE, documents, powers, text_column
from shelfscope.sources.tables import read_any

SHORTEST = 5
MIN_COVERAGE = 0.5
SLICE_BYTES = 16_000_000
# ASCII letters and digits stay; other ASCII characters separate words.
SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces; each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
THEIR_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, and single characters of scripts without spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", THEIR_MARKS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(SEPARATED).split()


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` ids, each derived from running sums."""
    sums = np.zeros(len(ids) + 1, np.uint64)
    sums[1:] = (ids.astype(np.uint64) * powers(BASE, len(ids))).cumsum(dtype=np.uint64)
    runs = len(ids) - length + 1
    return (sums[length:] - sums[:runs]) * powers(INVERSE, runs) if runs > 0 else np.zeros(0, np.uint64)


def tile(text: np.ndarray, item: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, length) of two id sequences, longest first."""
    free = [np.ones(len(text), bool), np.ones(len(item), bool)]

    def open_runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for ids, unmarked in zip((text, item), free):
            taken = np.concatenate([[0], np.cumsum(~unmarked)])
            at = np.flatnonzero(taken[length:] == taken[:-length]) if len(ids) >= length else np.zeros(0, int)
            out.append((run_hashes(ids, length)[at], at))
        return out

    tiles, longest = [], min(len(text), len(item))
    while longest >= shortest:
        low, high = shortest - 1, longest       # the longest shared run has a length in [low, high]
        while low < high:
            middle = (low + high + 1) // 2
            (ours, _), (theirs, _) = open_runs(middle)
            low, high = (middle, high) if np.isin(theirs, ours).any() else (low, middle - 1)
        longest = low
        if longest < shortest:
            break
        (ours, at), (theirs, where) = open_runs(longest)
        first = dict(zip(ours[::-1].tolist(), at[::-1].tolist()))
        marked = False
        for key, j in zip(theirs.tolist(), where.tolist()):
            i = first.get(key)
            if (i is not None and free[1][j:j + longest].all() and free[0][i:i + longest].all()
                    and (text[i:i + longest] == item[j:j + longest]).all()):
                free[0][i:i + longest] = free[1][j:j + longest] = False
                tiles.append((i, j, longest))
                marked = True
        if not marked:  # equal hashes of different runs
            longest -= 1
    return tiles


class Benchmark:
    """Items as word numbers, with an index of their seeds."""

    def __init__(self, items: list[tuple], shortest: int = SHORTEST):
        self.shortest, self.vocabulary, self.items, self.keys = shortest, {}, [], []
        for key, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if len(ids) >= shortest:
                self.keys.append(key)
                self.items.append(np.array(ids))
        seeds = [run_hashes(ids, shortest) for ids in self.items]
        order = np.argsort(np.concatenate(seeds), kind="stable") if seeds else np.zeros(0, int)
        self.seeds = np.concatenate(seeds)[order] if seeds else np.zeros(0, np.uint64)
        self.owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.places = np.concatenate([np.arange(len(s)) for s in seeds])[order] if seeds else order

    def covered(self, text: str | None, min_coverage: float) -> list[tuple[object, float]]:
        """Items of which tiles in ``text`` cover at least ``min_coverage``, with that share."""
        found = words(text)
        if len(found) < self.shortest or not len(self.seeds):
            return []
        ids = np.fromiter(map(self.vocabulary.get, found, [0] * len(found)), np.int64, len(found))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        inside = unknown[self.shortest:] == unknown[:-self.shortest]
        if not inside.any():
            return []
        hashes = np.unique(run_hashes(ids, self.shortest)[inside])
        begin, end = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        hits = np.concatenate([np.arange(a, b) for a, b in zip(begin[end > begin], end[end > begin])] or [[]]).astype(int)
        out = []
        for owner in np.unique(self.owners[hits]):
            item = self.items[owner]
            # Every tile is made of seeds, so the words under seeds bound the coverage.
            under = np.zeros(len(item), bool)
            for place in self.places[hits[self.owners[hits] == owner]]:
                under[place:place + self.shortest] = True
            if under.mean() >= min_coverage:
                share = sum(length for *_, length in tile(ids, item, self.shortest)) / len(item)
                if share >= min_coverage:
                    out.append((self.keys[owner], share))
        return out


def benchmark_slices(items: DataFrame, slice_bytes: int = SLICE_BYTES) -> Iterator[Benchmark]:
    """The items (item_id, text) in slices of about ``slice_bytes`` bytes of text each."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes)
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number)
        yield Benchmark([tuple(row) for row in part.select("item_id", "text").collect()])


def benchmark_hits(text: str | Column, items: Benchmark, item_type: str = "long",
                   min_coverage: float = MIN_COVERAGE) -> Column:
    """Struct column of two arrays: the items that a text holds, and how much of each."""
    def search(texts: list[str]) -> pd.DataFrame:
        hits = [items.covered(t, min_coverage) for t in texts]
        return pd.DataFrame({"items": [[k for k, _ in h] for h in hits], "coverage": [[c for _, c in h] for h in hits]})

    return text_column(search, f"items array<{item_type}>, coverage array<double>", text)


def contaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Rows (doc_id, item_id, coverage) for each benchmark item that a document holds."""
    kind = items.schema["item_id"].dataType.simpleString()
    out = docs.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("coverage")).limit(0)
    for part in benchmark_slices(items):
        found = docs.select("doc_id", benchmark_hits("text", part, kind, min_coverage).alias("hits"))
        pairs = F.explode(F.arrays_zip("hits.items", "hits.coverage"))
        out = out.unionByName(found.select("doc_id", pairs.alias("hit")).select(
            "doc_id", F.col("hit.items").alias("item_id"), F.col("hit.coverage").alias("coverage")))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold no benchmark item."""
    kind = items.schema["item_id"].dataType.simpleString()
    for part in benchmark_slices(items):
        docs = docs.where(F.size(benchmark_hits("text", part, kind, min_coverage)["items"]) == 0)
    return docs


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_any(spark, data_dir, "benchmark")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item, with the item and its coverage."""
    return contaminated(documents(spark, data_dir), benchmark_items(spark, data_dir))
