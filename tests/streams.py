"""Helpers to replay a table as a stream of several files."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from tests.oracle import _norm


def chunked_copy(data_dir: str, table: str, order_by: str, parts: int,
                 others=("hub_datasets", "search_terms")) -> tuple[str, list[str]]:
    """A new folder with ``table`` split into ``parts`` files in ``order_by`` order.

    Returns the folder and the chunk file paths (written into a side folder,
    to be moved in one by one); the other tables are copied whole.
    """
    folder = tempfile.mkdtemp(prefix="stream-data-")
    side = tempfile.mkdtemp(prefix="stream-chunks-")
    for name in others:
        shutil.copy(f"{data_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    t = t.take(t.column(order_by).to_pandas().argsort(kind="stable").to_numpy())
    size = -(-t.num_rows // parts)
    chunks = []
    for i in range(parts):
        path = f"{side}/{table}_{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        chunks.append(path)
    return folder, chunks


def folder_tables(data_dir: str, parts: int = 3,
                  names=("hub_datasets", "hub_updates", "search_terms", "product_reviews")) -> str:
    """A copy of the tables in which each is a folder of ``parts`` files."""
    copy = tempfile.mkdtemp(prefix="folder-data-")
    for name in names:
        t = pq.read_table(f"{data_dir}/{name}.parquet")
        os.mkdir(f"{copy}/{name}.parquet")
        size = -(-t.num_rows // parts)
        for i in range(parts):
            pq.write_table(t.slice(i * size, size), f"{copy}/{name}.parquet/part-{i}.parquet")
    return copy


def release(folder: str, chunks: list[str]) -> None:
    """Make chunk files visible to the stream (atomic rename into the folder)."""
    for path in chunks:
        os.replace(path, f"{folder}/{os.path.basename(path)}")


def same_rows(a, b) -> None:
    ra = Counter(tuple(_norm(v, 6) for v in r) for r in a.collect())
    rb = Counter(tuple(_norm(v, 6) for v in r) for r in b.select(*a.columns).collect())
    assert ra == rb, (f"{sum((ra - rb).values())} only in stream, {sum((rb - ra).values())} only in batch;"
                      f" e.g. {list(ra - rb)[:2]} vs {list(rb - ra)[:2]}")
