"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("hub_datasets", "hub_updates", "dataset_splits", "search_terms", "product_reviews",
          "documents", "pages", "embeddings", "events", "labels")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6) -> int:
    """Rows of ``df`` equal the SQL's rows as a multiset (floats rounded)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(_norm(v, places) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    if missing and extra and _close_rows(list(missing.elements()), list(extra.elements())):
        return sum(want.values())
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nunexpected e.g. {list(extra)[:3]}")
    return sum(want.values())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_rows(missing, extra) -> bool:
    """Rows left unmatched on both sides differ only by float rounding."""
    if len(missing) != len(extra):
        return False
    key = lambda r: tuple(round(v, 3) if isinstance(v, float) else str(v) for v in r)
    return all(_close(a, b) for a, b in zip(sorted(missing, key=key), sorted(extra, key=key)))
