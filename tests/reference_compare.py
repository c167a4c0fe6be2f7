"""Compare a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trade_reports", "trade_feed", "rfq_messages", "counterparty_csv", "instrument_csv", "rfq_executions", "fx_rates"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _cell(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple(("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows, duck_rows) -> list[str]:
    """Differences between two row lists (empty when equal as multisets)."""
    left = sorted((tuple(_cell(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_cell(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)}, reference {len(right)}"]
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= 5:
                break
    return problems
