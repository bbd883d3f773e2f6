"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("sku_master", "daily_demand", "stock_ledger", "demand_lines", "reorder_policies")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_rows(
    spark_cols: list[str],
    spark_rows: list,
    sql_cols: list[str],
    sql_rows: list,
    ordered: bool = False,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> list[str]:
    """Differences between two results, matched by column name."""
    problems = []
    if sorted(spark_cols) != sorted(sql_cols):
        return [f"columns differ: {spark_cols} vs {sql_cols}"]
    idx = [sql_cols.index(c) for c in spark_cols]
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(r[i]) for i in idx) for r in sql_rows]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
