"""Sketch-based reports stay within their stated error bounds (checked against
exact brute-force answers on the same tables)."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tillroll.plans import products, retail
from tillroll.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_within_five_percent(spark, folder):
    o = tables.orders(spark, folder)
    exact = {r[0]: r[1] for r in o.groupBy(F.trunc("OrderDate", "month")).agg(F.count_distinct("CustomerID")).collect()}
    got = {r["OrderMonth"]: r["Customers"] for r in products.approx_distinct_customers_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def _rank_share_ok(values: list, v, p: float, tol: float = 0.01) -> bool:
    at_most = bisect.bisect_right(values, v)
    return abs(at_most / len(values) - p) <= tol + 1e-12 or _tied_ok(values, v, p, tol)


def _tied_ok(values: list, v, p: float, tol: float) -> bool:
    # With ties the share "at or below v" jumps; any share between the rows
    # strictly below and the rows at or below is reachable as a rank.
    below = bisect.bisect_left(values, v) / len(values)
    upto = bisect.bisect_right(values, v) / len(values)
    return below - tol <= p <= upto + tol


def test_sales_quantiles_per_category(spark, folder):
    o = tables.orders(spark, folder)
    p = tables.products(spark, folder).select(F.col("ProductID").alias("pid"), "Category")
    j = o.join(p, o["ProductID"] == p["pid"], "left")
    sales = {}
    for r in j.select("Category", "Sales").collect():
        sales.setdefault(r[0], [])
        if r[1] is not None:
            sales[r[0]].append(r[1])
    got = products.approx_sales_quantiles_per_category(spark, folder).collect()
    assert {r["Category"] for r in got} == set(sales)
    for r in got:
        values = sorted(sales[r["Category"]])
        for col, q in (("Q25", 0.25), ("Q50", 0.5), ("Q75", 0.75)):
            if not values:
                assert r[col] is None
            else:
                assert _rank_share_ok(values, r[col], q), (r["Category"], col)


def test_frequent_products(spark, folder):
    o = tables.orders(spark, folder)
    n = o.count()
    exact = {r[0]: r[1] for r in o.where("ProductID IS NOT NULL").groupBy("ProductID").count().collect()}
    got = {r["ProductID"]: r["Orders"] for r in products.approx_frequent_products(spark, folder).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n


def test_describe_approx_close_to_exact(spark, folder):
    exact = {r["Column"]: r for r in retail.retail_describe(spark, folder).collect()}
    approx = {r["Column"]: r for r in retail.retail_describe_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    clean = retail.cleaned(spark, folder)
    for name, e in exact.items():
        a = approx[name]
        assert a["Count"] == e["Count"] and a["Min"] == e["Min"] and a["Max"] == e["Max"]
        assert a["Mean"] == pytest.approx(e["Mean"], rel=1e-9)
        if e["Std"] is None:
            assert a["Std"] is None
        else:
            assert a["Std"] == pytest.approx(e["Std"], rel=1e-9)
        if name == "Date":
            continue
        values = sorted(float(r[0]) for r in clean.select(name).collect())
        for col, q in (("Q25", 0.25), ("Q50", 0.5), ("Q75", 0.75)):
            assert _rank_share_ok(values, a[col], q), (name, col)
