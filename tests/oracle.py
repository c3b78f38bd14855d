"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from admitflow.sources.tables import HOSPITAL_TABLES, table_path


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in HOSPITAL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("date", v.isoformat()[:10]) if len(v.isoformat()) == 10 else ("ts", v.isoformat())
    return ("v", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x[0], round(x[1], 6)) if x[0] == "num" else x for x in row)


def same_rows(spark_rows: list, oracle_rows: list, ordered: bool = False) -> tuple[bool, str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in oracle_rows]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=lambda r: repr(_key(r)))
        right = sorted(right, key=lambda r: repr(_key(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""
