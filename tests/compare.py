"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDING_TABLES = (
    "cashbook_cells",
    "fx_payloads",
    "weather_lines",
    "rate_cells",
    "price_cells",
    "price_catalog",
    "trade_payloads",
    "term_pages",
    "face_items",
    "people",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _order(x):
    """Sort key of a value: floats rounded, so summation-order noise does not reorder rows."""
    if isinstance(x, float):
        return (False, f"{round(x, 4) + 0.0}")
    if isinstance(x, tuple):
        return (x is None, str(tuple(_order(y) for y in x)))
    return (x is None, str(x))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_order(x) for x in r))


def same_value(a, b) -> bool:
    """Equal, with floats equal up to 1e-9 relative (sums in another order differ in the last bits)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    actual_df = spark_df.select(*cols)
    actual = normalise(actual_df.collect())
    expected = normalise(expected)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    diffs = [(a, e) for a, e in zip(actual, expected) if not same_value(a, e)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[0]}"
