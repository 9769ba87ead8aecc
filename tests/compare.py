"""Helpers to compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("listings", "reviews", "listing_exports", "review_exports")


def duckdb_result(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(base_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return _norm_value(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def normalise_rows(rows, ordered: bool) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
    return out


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, base_dir: str, ordered: bool = False) -> None:
    got = normalise_rows(spark_rows(df), ordered)
    names, exp_rows = duckdb_result(sql, base_dir)
    assert list(df.columns) == names, (df.columns, names)
    exp = normalise_rows(exp_rows, ordered)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert _rows_equal(a, b), f"row {i}: spark {a} != duckdb {b}"


def _rows_equal(a: tuple, b: tuple) -> bool:
    import datetime as dt

    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, dt.date) and not isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
            y = y.date()
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-9):
                return False
            continue
        if x != y:
            return False
    return True
