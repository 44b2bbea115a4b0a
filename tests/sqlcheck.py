"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

SIGNIFICANT = 10


def norm(v):
    """A hashable, tolerance-friendly form of a value from either engine."""
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.{SIGNIFICANT}g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, tables_dir: str, sql: str, ordered_by: list[str] | None = None) -> tuple[bool, str]:
    """Whether the Spark rows equal the SQL rows as multisets (same column names).

    With ``ordered_by``, also checks that the Spark rows come in the order of
    those columns.
    """
    cols, expected = run_sql(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} sql {cols}"
    got = df.collect()
    g = Counter(tuple(norm(v) for v in r) for r in got)
    e = Counter(tuple(norm(v) for v in r) for r in expected)
    if g != e:
        missing = list((e - g).elements())[:3]
        extra = list((g - e).elements())[:3]
        return False, f"rows differ ({len(got)} vs {len(expected)}): missing {missing} extra {extra}"
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]
        for a, b in zip(keys, keys[1:]):
            if any(x is None for x in a + b):
                continue
            if a > b:
                return False, f"order broken at {a} > {b}"
    return True, f"{len(got)} rows"
