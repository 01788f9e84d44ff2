"""Helpers that several corpus operators share: stored intermediate tables, batches and sorted groups."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import fresh_path, has_checkpoint_dir
from shelfscope.sources.tables import read_any

WORD = r"[^\x20\x09-\x0D]+"
BASE = 0x9E3779B97F4A7C15           # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_any(spark, data_dir, "documents")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate table, below ``spark.checkpoint.dir``.

    Only a session whose tasks all run inside this one process may go without
    that setting; it then gets a temporary folder.
    """
    if not has_checkpoint_dir(spark):
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("spark.checkpoint.dir is not set; configure a shared folder for it")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return fresh_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read that copy.

    Later branches share the work, and a lost executor costs only its own
    tasks: the copy is on shared storage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of a key's text, modulo ``modulus``: the same fold on every run and engine."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(modulus))


@lru_cache(maxsize=2)
def _power_table(of: int, size: int) -> np.ndarray:
    factors = np.full(size, of, np.uint64)
    factors[:1] = 1
    return factors.cumprod(dtype=np.uint64)


def powers(of: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2**64."""
    return _power_table(of, 1 << max(12, n - 1).bit_length())[:n] if n > 0 else np.zeros(0, np.uint64)


def hashed_words(texts: list[str], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, and the number of its text.

    Each word's hash is read off one running sum over all bytes, so the cost is
    that of a few array operations. With ``lower``, A-Z count as a-z.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n" + b"\n".join(parts) + b"\n"
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    begins = 1 + np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts[:-1]], dtype=np.int64)]).astype(np.int64)
    return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(begins, starts, "right") - 1


def chunks(texts: Iterable[str | None], most: int = 250_000) -> Iterator[list[str]]:
    """Lists of whole texts (null as empty) with about ``most`` characters each, to bound a task's memory."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def short_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send Python tasks at most ``rows`` texts at a time, unless the session has its own number.

    Spark's default of 10,000 suits numbers; as many long texts may fill a worker's memory.
    """
    key, default = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, str(rows))


def text_column(function: Callable[[list[str]], pd.Series | pd.DataFrame], returns: str, text: str | Column,
                most: int = 250_000) -> Column:
    """A column that ``function`` makes of whole texts, null ones as empty, about ``most`` characters at a time."""
    kind = pd.DataFrame if " " in returns else pd.Series

    def run(batches):
        for texts in batches:
            yield pd.concat([function(part) for part in chunks(texts, most)] or [function([])], ignore_index=True)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[kind]}
    short_batches(SparkSession.active())
    return F.pandas_udf(run, returns)(F.col(text) if isinstance(text, str) else text)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of whole key groups from batches sorted by ``keys``, many groups at a time.

    Each yielded piece ends at a group's end, and its item ``"starts"`` holds
    the offsets where its groups begin. Memory is bounded by one batch plus the
    largest group.
    """
    held: list[dict[str, np.ndarray]] = []

    def joined(parts):
        return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}

    def changes(cols):
        differs = np.zeros(max(0, len(cols[keys[0]]) - 1), bool)
        for key in keys:
            differs |= cols[key][1:] != cols[key][:-1]
        return np.flatnonzero(differs) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
        cuts = changes(cols)
        same = held and all(held[-1][key][-1] == cols[key][0] for key in keys)
        if same and not len(cuts):
            held.append(cols)
            continue
        last = cuts[-1] if len(cuts) else 0
        whole = held + ([{n: c[:last] for n, c in cols.items()}] if last else [])
        held = [{n: c[last:] for n, c in cols.items()}]
        if whole:
            out = joined(whole)
            yield out | {"starts": np.concatenate([[0], changes(out)]).astype(np.int64)}
    if held:
        out = joined(held)
        yield out | {"starts": np.concatenate([[0], changes(out)]).astype(np.int64)}
