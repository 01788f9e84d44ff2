"""Spelling variants: rare words that are one edit away from a far more frequent one.

Words lie in a trie over letter-group counts: its first level divides them by
how many letters of the first group they have, the next by those of the second,
and so on. One inserted, deleted or replaced letter leaves at most one count one
higher and at most one other one lower, so a depth-first search that may spend
one surplus and one deficit meets every near word. Only the words in the leaves
it reaches are compared letter by letter.

The trie is spread over the cluster: its upper levels are the key of a shuffle,
and a word visits the subtrees that its budget reaches there. The cut lies deep
enough for every subtree to stay small, however many words there are.

Defined cases: a null text has no words. Repeated rows count each time. An empty
table gives no words. A word without a near one is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import short_batches, stored

RUNS = re.compile(r"[A-Za-zÀ-ÿ]+")
GROUPS = 16                          # letters whose code points are 16 apart share a group
SUBTREE = 20_000                     # most words below one cut, as long as the trie has levels left
HELD = 500_000


def lowered(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def vocabulary(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """Rows (word, n): runs of Latin letters with enough letters and occurrences in all texts."""
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(w for w in RUNS.findall(lowered(text or "")) if len(w) >= letters)
                if len(counts) >= HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts):
        return pd.DataFrame(list(counts.items()), columns=["word", "n"])

    short_batches(docs.sparkSession)
    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def letter_counts(word: str) -> bytes:
    """How many letters of each group a word has."""
    counts = bytearray(GROUPS)
    for letter in word:
        at = (ord(letter) - 1) % GROUPS
        counts[at] = min(counts[at] + 1, 255)
    return bytes(counts)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter lies between two different words."""
    if len(a) > len(b):
        a, b = b, a
    half, longer = len(a) // 2, len(b) - len(a)
    if longer > 1 or a[:half] != b[:half] and a[half:] != b[half + longer:]:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1 - longer:] == b[at + 1:]


def visits(counts: bytes, depth: int) -> Iterator[tuple[bytes, int, int]]:
    """The subtrees after a word's own that a search from it reaches, with the surplus and deficit left.

    Of two subtrees in reach of each other only the first one's words travel, so each pair meets once.
    """
    for more in range(depth):
        key = bytearray(counts[:depth])
        key[more] = min(key[more] + 1, 255)
        yield bytes(key), 0, 1
        for less in range(more + 1, depth):
            if counts[less]:
                key[less] -= 1
                yield bytes(key), 0, 0
                key[less] += 1


class Trie:
    """The words of one subtree by their letter-group counts from ``depth`` on."""

    def __init__(self, depth: int):
        self.depth, self.root = depth, {}

    def add(self, word: str, n: int, counts: bytes) -> None:
        node = self.root
        for count in counts[self.depth:]:
            node = node.setdefault(count, {})
        node[word] = n

    def near(self, word: str, counts: bytes, surplus: int = 1, deficit: int = 1) -> list[tuple[str, int]]:
        """The words (with n) one edit away from ``word``."""
        found, open_nodes = [], [(self.root, self.depth, surplus, deficit)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            if level == GROUPS:
                found.extend((other, n) for other, n in node.items() if one_edit(word, other))
                continue
            count = counts[level]
            if count in node:
                open_nodes.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                open_nodes.append((node[count + 1], level + 1, 0, deficit))
            if deficit and count - 1 in node:
                open_nodes.append((node[count - 1], level + 1, surplus, 0))
        return found


def cut_depth(words: DataFrame, most: int = SUBTREE) -> int:
    """The first level, from the fifth on, below which no subtree holds more than ``most`` words."""
    for depth in range(5, GROUPS):
        largest = words.groupBy(F.substring("counts", 1, depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            return depth
    return GROUPS


def near_words(words: DataFrame, most: int = SUBTREE) -> DataFrame:
    """For rows (word, n) of different words: (word, n_near, near, near_n) with the most frequent near word."""
    def counted(batches):
        for batch in batches:
            yield batch.assign(counts=[letter_counts(w) for w in batch["word"]])

    words = stored(words.select("word", "n").mapInPandas(counted, "word string, n long, counts binary"), "letter-counts")
    depth = cut_depth(words, most)

    def travel(batches):
        for batch in batches:
            yield pd.DataFrame([(key, guest, surplus, deficit, word, n, counts)
                                for word, n, counts in zip(batch["word"], batch["n"], batch["counts"])
                                for key, guest, surplus, deficit in
                                [(counts[:depth], False, 1, 1), *((k, True, s, d) for k, s, d in visits(counts, depth))]],
                               columns=["key", "guest", "surplus", "deficit", "word", "n", "counts"])

    def search(batches):
        key, trie, best = None, Trie(depth), {}
        for batch in batches:
            done = []
            for at, guest, surplus, deficit, word, n, counts in zip(*(batch[c] for c in batch.columns)):
                if at != key:
                    done.extend((w, *b) for w, b in best.items())
                    key, trie, best = at, Trie(depth), {}
                for other, other_n in trie.near(word, counts, surplus, deficit):
                    note(best, word, other, other_n)
                    note(best, other, word, n)
                if not guest:
                    trie.add(word, n, counts)
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame([(w, *b) for w, b in best.items()], columns=columns)

    def note(best, word, other, n):
        count, most_n, most_near = best.get(word, (0, 0, ""))
        if (-n, other) < (-most_n, most_near):
            most_n, most_near = n, other
        best[word] = count + 1, most_n, most_near

    columns = ["word", "n_near", "near_n", "near"]
    kinds = "key binary, guest boolean, surplus int, deficit int, word string, n long, counts binary"
    found = (words.mapInPandas(travel, kinds).repartition("key").sortWithinPartitions("key", "guest")
             .mapInPandas(search, "word string, n_near long, near_n long, near string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) from rows (word, form): each chain of forms followed to its end, in doubling steps."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(further, "root", "left"), "spelling-roots")
        if joined.where("next is not null").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of the texts with its form: its most frequent near word, if that occurs ``times`` as often.

    Rows (word, form, root, n, n_near, form_n); ``root`` is the last form of the
    chain that starts at the word.
    """
    words = stored(vocabulary(docs, letters, least), "vocabulary")
    common = F.col("near_n") >= times * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "spelling-forms")
    last = roots(found.where("form is not null"))
    return found.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
