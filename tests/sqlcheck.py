"""Compare a Spark result with independent SQL run by DuckDB over the same tables.

Rows are compared as multisets: both sides are normalised (numbers to float,
dates and times to ISO text), sorted, and matched column by column, floats
with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "claims",
    "claim_submissions",
    "patients",
    "providers",
    "procedures",
    "facilities",
    "retail_orders",
    "accounts",
    "products",
    "reps",
    "support_tickets",
    "budgets",
    "metric_catalog",
]


def run_sql(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, base_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Raise AssertionError with the first differing row when results differ."""
    cols, expected = run_sql(base_dir, sql)
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        ok = all(_close(a, b, rel) for a, b in zip(g, w))
        assert ok, f"row differs:\n spark  {g}\n duckdb {w}"
