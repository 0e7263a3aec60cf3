"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["product_events", "event_messages", "products", "price_changes", "ip_ranges", "metric_points"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int = 6):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("num", "nan")
        return ("num", f"{round(f, digits):.{digits}f}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if v is None:
        return ("null", "")
    return ("str", str(v))


def _close(a, b) -> bool:
    """Values agree, numbers within a relative 1e-9 (summation order may differ)."""
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "num" and b[0] == "num":
            try:
                return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=2e-6)
            except ValueError:
                return False
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame holds the same columns and rows as the SQL result."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(expected)
    if got != want and (len(got) != len(want) or not all(_close(g, w) for g, w in zip(got, want))):
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
