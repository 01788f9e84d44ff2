"""Secrets in texts: fixed patterns, and formats inferred from labelled credentials.

Three patterns find assigned values, access keys and long hexadecimal strings.
The values they find, or any labelled ones, then teach probabilistic automata:
the values of a kind form a prefix tree, whose states are merged where their
outgoing frequencies agree within a Hoeffding bound. Another automaton learns the
other long strings of the corpus. Every long string, or part of one, that no pattern
covers is a candidate, and is reported as ``format`` where a credential automaton explains it
better than the ordinary one by ``min_evidence``.

Spans are code point offsets, end exclusive. Defined cases: null, empty and blank
texts have no spans; repeated texts get equal spans; without examples of
credentials or of ordinary strings only the patterns speak.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import documents, short_batches, text_column

KINDS = ("assign", "access", "hex", "format")
ORDINARY = "ordinary"
# Searched in texts with A-Z lowered, which only the names of the values need.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
LEAST = {"assign": 6, "access": 20, "hex": 24, "format": 16}
SPANS = "kinds array<string>, starts array<int>, ends array<int>"


def _members(pattern: bytes) -> bytes:
    """A table that turns the bytes of a character class into x and all others into spaces."""
    inside = re.compile(b"[" + pattern + b"]")
    return bytes(120 if inside.match(bytes([c])) else 32 for c in range(256))


HEX = _members(rb"0-9a-f")
SEPARATORS = (b"/", b"+", b"_", b".", b"=", b"-")
VALUE = _members(rb"A-Za-z0-9+/_.=-")
# Characters by class, with the number of characters in each; others stand for themselves.
CLASSES = {b"0": b"0-9", b"a": b"a-f", b"g": b"g-z", b"A": b"A-F", b"G": b"G-Z"}
SIZES = {48: 10, 97: 6, 103: 20, 65: 6, 71: 20}
SYMBOLS = bytes(next((k[0] for k, v in CLASSES.items() if re.match(b"[" + v + b"]", bytes([c]))), c) for c in range(256))


def _runs(data: bytes, table: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of at least ``least`` bytes of a class."""
    marked, needle = data.translate(table), b"x" * least
    at = marked.find(needle)
    while at >= 0:
        end = marked.find(b" ", at)
        end = len(marked) if end < 0 else end
        yield at, end
        at = marked.find(needle, end)


def characters(text: str | None) -> bytes:
    """One byte per code point: ASCII as it is, everything else as bytes that no pattern holds."""
    return (text or "").encode("latin-1", "replace")


def pattern_spans(data: bytes) -> list[tuple[int, int, str, int]]:
    """Spans (start, end, kind, start of the value) that the fixed patterns find, by start and kind."""
    out = []
    if b"=" in data or b":" in data:
        out += [(m.start(), m.end(), "assign", m.start(1)) for m in ASSIGN.finditer(data.lower())
                if m.end() - m.start(1) >= LEAST["assign"]]
    if b"AKIA" in data:
        out += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(data)
                if m.end() - m.start() >= LEAST["access"]]
    out += [(a, b, "hex", a) for a, b in _runs(data, HEX, LEAST["hex"])]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def other_strings(data: bytes, spans: list[tuple[int, int, str, int]], parts: bool = False) -> Iterator[tuple[int, int]]:
    """Long strings of credential characters that touch no span; with ``parts``, also what spans leave of the others.

    A sign that separates such a part from a span belongs to neither.
    """
    at, reach = 0, 0
    for start, end in _runs(data, VALUE, LEAST["format"]):
        left, free = [], max(start, reach)
        while at < len(spans) and spans[at][0] < end:
            left.append((free, spans[at][0]))
            reach = max(reach, spans[at][1])
            free = max(free, reach)
            at += 1
        for a, b in [*left, (free, end)]:
            if (a, b) != (start, end):
                a += a > start and data[a:a + 1] in SEPARATORS
                b -= b < end and data[b - 1:b] in SEPARATORS
            if b - a >= LEAST["format"] and (parts or (a, b) == (start, end)):
                yield a, b


class Automaton:
    """A deterministic probabilistic automaton over character classes, inferred from examples."""

    def __init__(self, examples: list[bytes], significance: float = 0.05):
        self.count, self.stop, self.next = [0], [0], [{}]
        for example in examples:
            state = 0
            for symbol in example.translate(SYMBOLS):
                self.count[state] += 1
                state = self.next[state].setdefault(symbol, self._new())
            self.count[state] += 1
            self.stop[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / significance))
        self._infer()
        self._weigh()

    def _new(self) -> int:
        if self.count[-1] or len(self.count) == 1:
            self.count.append(0)
            self.stop.append(0)
            self.next.append({})
        return len(self.count) - 1

    def _alike(self, one: int, other: int) -> bool:
        """Whether two states and all that follows them have compatible frequencies."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a], self.count[b]
            if not n or not m:
                continue
            most = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.stop[a] / n - self.stop[b] / m) > most:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                p = self.passes[a].get(symbol, 0) / n
                q = self.passes[b].get(symbol, 0) / m
                if abs(p - q) > most:
                    return False
                if x is not None and y is not None and x != y:
                    pairs.append((x, y))
        return True

    def _merge(self, into: int, tree: int) -> None:
        """Fold the tree below one state into another state."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.count[a] += self.count[b]
            self.stop[a] += self.stop[b]
            for symbol, below in self.next[b].items():
                self.passes[a][symbol] += self.passes[b][symbol]
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], below))
                else:
                    self.next[a][symbol] = below

    def _infer(self) -> None:
        """Merge each tree state into the first settled state it agrees with, else settle it."""
        self.passes = [Counter({s: self.count[t] for s, t in following.items()}) for following in self.next]
        settled, known, open_ends = [0], {0}, deque((0, s) for s in sorted(self.next[0]))
        while open_ends:
            origin, symbol = open_ends.popleft()
            state = self.next[origin][symbol]
            if state in known:
                continue
            into = next((s for s in settled if self._alike(s, state)), None)
            if into is None:
                settled.append(state)
                known.add(state)
                open_ends.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[origin][symbol] = into
                self._merge(into, state)
                open_ends.extend((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in known)
        self.settled = settled

    def _weigh(self) -> None:
        """Log-probabilities per character, with a little room for what a state has not seen."""
        total = Counter()
        for state in self.settled:
            total.update(self.passes[state])
        symbols = sorted(set(SYMBOLS[c] for c in range(256) if VALUE[c] == 120))
        everything = sum(total.values()) + len(symbols)
        usual = {s: (total[s] + 1) / everything for s in symbols}
        self.log = {}
        for state in self.settled:
            n = self.count[state] + 1
            self.log[state] = {s: (math.log((self.passes[state][s] + usual[s]) / n / SIZES.get(s, 1)),
                                   self.next[state].get(s, -1)) for s in symbols}
            self.log[state][None] = math.log((self.stop[state] + 0.02) / n)
        self.log[-1] = {s: (math.log(usual[s] / SIZES.get(s, 1)), -1) for s in symbols} | {None: math.log(0.02)}

    def likelihood(self, value: bytes) -> float:
        """Natural log of the probability of a value."""
        state, out = 0, 0.0
        for symbol in value.translate(SYMBOLS):
            step, state = self.log[state][symbol]
            out += step
        return out + self.log[state][None]


def examples(docs: DataFrame, most: int = 2_000, longest: int = 200) -> DataFrame:
    """At most ``most`` distinct values (kind, value) of each pattern, and as many ordinary strings.

    Values are drawn by the smallest hashes, so the sample does not depend on
    how the documents are stored; each task passes on no more than ``most`` of a
    kind. Values over ``longest`` characters teach nothing about formats.
    """
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, dict[int, bytes]] = {}
        for batch in batches:
            for text in batch["text"]:
                data = characters(text)
                spans = pattern_spans(data)
                for kind, value in ([(kind, data[at:end]) for _, end, kind, at in spans]
                                    + [(ORDINARY, data[a:b]) for a, b in other_strings(data, spans)]):
                    if len(value) <= longest:
                        held.setdefault(kind, {})[xxhash.xxh3_64_intdigest(value) >> 1] = value
            for kind, values in held.items():
                if len(values) > 4 * most:
                    held[kind] = {k: values[k] for k in heapq.nsmallest(most, values)}
        for kind, values in held.items():
            least = heapq.nsmallest(most, values)
            yield pd.DataFrame({"kind": kind, "order": least, "value": [values[k].decode("latin-1") for k in least]})

    short_batches(docs.sparkSession)
    drawn = docs.select("text").mapInPandas(draw, "kind string, order long, value string").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("order"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= most).select("kind", "value")


class Formats:
    """Automata of credential kinds beside one of ordinary strings."""

    def __init__(self, labelled: list[tuple[str, str]], min_evidence: float = math.log(1000)):
        values: dict[str, list[bytes]] = {}
        for kind, value in sorted(labelled):
            values.setdefault(kind, []).append(value.encode("latin-1", "replace"))
        self.ordinary = Automaton(values.pop(ORDINARY)) if ORDINARY in values else None
        self.credentials = [Automaton(v) for v in values.values()]
        self.min_evidence = min_evidence

    def is_credential(self, value: bytes) -> bool:
        if not self.ordinary or not self.credentials:
            return False
        usual = self.ordinary.likelihood(value)
        return max(a.likelihood(value) for a in self.credentials) - usual >= self.min_evidence


def learn_formats(labelled: DataFrame) -> Formats:
    """Infer formats from a bounded table (kind, value), such as that of :func:`examples`."""
    return Formats([(r["kind"], r["value"]) for r in labelled.select("kind", "value").collect()])


def spans_of(text: str | None, formats: Formats) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text, by start and kind."""
    data = characters(text)
    spans = pattern_spans(data)
    more = [(a, b, "format", a) for a, b in other_strings(data, spans, parts=True) if formats.is_credential(data[a:b])]
    return [s[:3] for s in sorted(spans + more, key=lambda s: (s[0], KINDS.index(s[2])))]


def secret_spans(text: str | Column, formats: Formats) -> Column:
    """Struct column of three arrays: kinds, starts and ends of a text's secrets."""
    def find(texts: list[str]) -> pd.DataFrame:
        spans = [spans_of(t, formats) for t in texts]
        return pd.DataFrame({"kinds": [[s[2] for s in x] for x in spans], "starts": [[s[0] for s in x] for x in spans],
                             "ends": [[s[1] for s in x] for x in spans]})

    return text_column(find, SPANS, text)


def masked(text: str, formats: Formats, mask: str = "[secret]") -> str:
    """The text with every secret replaced by ``mask``; overlapping spans are replaced together."""
    parts, at = [], 0
    for start, end, _ in spans_of(text, formats):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Documents with their secrets masked; where there is a column n_chars, it counts the new text."""
    formats = learn_formats(examples(docs))
    hidden = text_column(lambda texts: pd.Series([masked(t, formats) for t in texts], dtype=object), "string", "text")
    hidden = docs.withColumn("text", F.when(F.col("text").isNotNull(), hidden))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each pattern, a digest of those spans, and all spans."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", secret_spans("text", learn_formats(examples(docs))).alias("found"))
    spans = found.select("doc_id", F.arrays_zip("found.kinds", "found.starts", "found.ends").alias("spans"))

    def listed(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kinds"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kinds"] != "format")
    return spans.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
