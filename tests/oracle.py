"""Run a reference SQL query in DuckDB over the same Parquet tables and compare
its rows with a Spark result as bags (order-free), with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_orders", "shop_orders_feed", "shop_orders_archive", "shop_customers", "shop_employees", "shop_products", "retail_raw", "events"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, int):
            out.append((2, v))
        elif isinstance(v, float):
            out.append((2, float(f"{v:.8g}")))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _same(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_bag(spark_cols, spark_rows, sql_cols, sql_rows, label=""):
    assert list(spark_cols) == list(sql_cols), f"{label}: columns {spark_cols} != {sql_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs\n spark: {a}\n sql:   {b}")
