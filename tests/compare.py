"""Comparison of a Spark result with a DuckDB result over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "ap_line_items", "ap_uploads", "currency_rates", "ledger_workbooks", "roster_entries",
    "access_requests", "roster_changes", "roster_requests",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in rec) for rec in cur.fetchall()]
    return cols, sorted(rows, key=repr)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool,)):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(out, key=repr)


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    cols, got = spark_rows(spark_df)
    want_cols, want = duckdb_rows(data_dir, sql)
    problems = []
    if want_cols != cols:
        problems.append(f"columns differ: spark {cols} vs sql {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    for g, w in bad[:limit]:
        problems.append(f"spark {g}\n  sql {w}")
    if len(got) != len(want) and not bad:
        extra = set(map(repr, got)) ^ set(map(repr, want))
        problems.extend(sorted(extra)[:limit])
    return problems
