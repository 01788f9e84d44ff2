"""Near-duplicate groups by SimHash fingerprints and a ring of segments.

A fingerprint has 64 bits; each is set where more than half of a text's word
shingles have it set in their XXH64. Texts are linked where their fingerprints
differ in at most ``max_bits`` bits, and groups are the connected components.

Candidates come from the pigeonring principle: lay the segments of two
fingerprints on a ring; if they differ in at most d of all bits, then from some
segment onwards every run of consecutive segments differs in at most its
proportional share of d. The first segments of such a run leave few places for
differences, so the combinations of segments that must be equal serve as join
keys, the whole run is checked next, and only then all 64 bits.

Defined cases: a null, empty or blank text has fingerprint 0 and is linked like
any other. Texts shorter than a shingle are one shingle. Rows that share an id
are one node with several fingerprints. A row with a null id has a fingerprint
but no component, since nothing could refer to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import documents, sorted_groups, stored, text_column
from shelfscope.llm.components import connected_components

SEGMENTS = 8
BITS = 64 // SEGMENTS


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text, as an unsigned number."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(ends)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):  # bits are unpacked in pieces of half a megabyte
        part = hashes[at:at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: str | Column, words: int = 4) -> Column:
    """The 64-bit fingerprint of a text column, as a signed long."""
    return text_column(lambda texts: pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64)),
                       "long", text)


def _budgets(max_bits: int) -> np.ndarray:
    """Most differing bits allowed in the first 1, 2, ... segments of a run."""
    return np.arange(1, SEGMENTS + 1) * max_bits // SEGMENTS


def equal_segments(max_bits: int, run: int = 5) -> list[tuple[int, ...]]:
    """Sets of places in a run of segments of which one is equal in every pair within ``max_bits``.

    With 8 segments and 4 bits, a run of 5 gives 5 sets of 3 segments, 24 bits
    to join on; a run of 7 gives keys of 32 bits for billions of fingerprints.
    """
    budgets = _budgets(max_bits)
    if budgets[0]:
        raise ValueError(f"at most {SEGMENTS - 1} differing bits can be searched with {SEGMENTS} segments")
    differing = int(budgets[run - 1])
    return [tuple(p for p in range(run) if p not in other)
            for other in combinations(range(run), differing)
            if all(sum(p <= at for p in other) <= budgets[at] for at in range(run))]


def _mask(start: int, places: tuple[int, ...]) -> int:
    mask = sum(((1 << BITS) - 1) << (64 - BITS * (1 + (start + p) % SEGMENTS)) for p in places)
    return mask - (1 << 64) if mask >> 63 else mask


def _near(one: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which fingerprints pass the run check from segment ``start`` and then the full one."""
    differing = one ^ others
    parts = np.bitwise_count(differing.astype(">u8").view(np.uint8).reshape(-1, SEGMENTS))
    runs = np.cumsum(np.roll(parts, -start, axis=1)[:, :-1], axis=1)
    passed = np.flatnonzero((runs <= _budgets(max_bits)[:-1]).all(axis=1))
    return passed[np.bitwise_count(differing[passed]) <= max_bits]


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each group with equal segments, a spanning forest of its links instead of all pairs."""
    for piece in sorted_groups(batches, ["start", "key"]):
        marks, ids, starts = piece["mark"].view(np.uint64), piece["id"], piece["starts"]
        ends = np.append(starts[1:], len(ids))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for begin, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            start, rest = int(piece["start"][begin]), np.arange(begin, end)
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    at = queue.pop()
                    near = _near(marks[at], marks[rest], start, max_bits)
                    if len(near):
                        found.append((np.full(len(near), ids[at]), ids[rest[near]]))
                        queue.extend(rest[near])
                        rest = np.delete(rest, near)
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicate_groups(marks: DataFrame, max_bits: int = 4, run: int = 5) -> DataFrame:
    """From rows (id, mark) to one row per distinct fingerprint: mark, and the smallest id it reaches.

    Equal fingerprints are collapsed before the search, so copies cost nothing
    there, and a group of similar ones gives as many links as it has members.
    """
    nodes = marks.where(F.col("id").isNotNull()).groupBy("mark").agg(F.min("id").alias("id"))
    patterns = [(start, places) for start in range(SEGMENTS) for places in equal_segments(max_bits, run)]
    keyed = nodes.select("id", "mark", F.explode(F.array(*[
        F.struct(F.lit(start).cast("byte").alias("start"),
                 F.xxhash64(F.lit(number), F.col("mark").bitwiseAND(F.lit(_mask(start, places)))).alias("key"))
        for number, (start, places) in enumerate(patterns)])).alias("at")).select("at.start", "at.key", "mark", "id")
    edges = (keyed.repartition("start", "key").sortWithinPartitions("start", "key")
             .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long"))
    # An id with several fingerprints links the nodes that hold them.
    several = marks.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high").select("id")
    same_id = (marks.join(several, "id").withColumnRenamed("id", "b")
               .join(nodes.withColumnRenamed("id", "a"), "mark").select("a", "b"))
    groups = connected_components(edges.unionByName(same_id))
    return (nodes.join(groups, nodes["id"] == groups["node"], "left")
            .select("mark", F.coalesce("component", "id").alias("component_id")))


def with_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows (doc_id, mark, component_id) for every document."""
    marks = stored(docs.select(F.col("doc_id").alias("id"), fingerprint("text", words).alias("mark")), "fingerprints")
    groups = near_duplicate_groups(marks, max_bits)
    return marks.join(groups, "mark", "left").select(
        F.col("id").alias("doc_id"), "mark", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document and leave one row. Rows with a null
    id can't be told apart by id and stay.
    """
    kept = with_groups(docs, words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = with_groups(documents(spark, data_dir))
    digits = F.lpad(F.lower(F.hex("mark")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
