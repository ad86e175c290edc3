"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ledger_rows", "export_lines", "address_tags", "class_rules", "transaction_blocks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_bag(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None if both bags of rows are equal (doubles within ``rel``), else a message."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    b = sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"row {i}: width {len(x)} != {len(y)}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return f"row {i}: {x} != {y}"
                    continue
                if not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-12):
                    return f"row {i}: {x} != {y}"
            elif str(u) != str(w):
                return f"row {i}: {x} != {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def check_against_sql(df, con, sql: str, rel: float = 1e-9) -> str | None:
    expected = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
    return same_bag(spark_rows(df), expected, rel=rel)
