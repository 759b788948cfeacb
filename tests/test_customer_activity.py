"""Duplicate customers, products bought together and customer counts over periods."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from tillroll.operators import activity, changes, itemsets, similar
from tillroll.plans import customers
from tillroll.sources import tables


def one_edit(a: str, b: str) -> bool:
    """Whether the texts are equal or one insertion, removal, replacement or swap apart."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return len(b) - len(a) == 1 and a[i:] == b[i + 1:]
    return a[i + 1:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def test_one_edit_pairs(spark):
    # Made up: short names over few letters, so that many are close in several ways.
    names = sorted({f"{a}{b}{c}{d}".strip() for a in "abé" for b in "ab " for c in "ab" for d in "abb "} | {"x" * 300, "x" * 301})
    names = [n for n in names if " " not in n]
    df = spark.createDataFrame([(n, "DE") for n in names], "Name string, Country string")
    found = [(r.a.Name, r.b.Name) for r in similar.one_edit_pairs(df, "Name", ["Country"]).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in names for b in names if a != b and one_edit(a, b)}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_customer_duplicates_equal_comparing_all(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    plain = lambda s: None if s is None else re.sub(r"[\W_]", "", s.lower())
    people = [(c, plain(country), plain(a), plain(b)) for c, a, b, country, _ in map(tuple, tables.customers(spark, folder).collect())]
    people = [(c, country, a + b) for c, country, a, b in people if a and b]
    matches = {}
    for (c, country, a), (d, other, b) in combinations(people, 2):
        if country == other and abs(len(a) - len(b)) < 2 and one_edit(a, b):
            matches.setdefault(c, {c}).add(d)
            matches.setdefault(d, {d}).add(c)
    found = customers.customer_duplicates(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted((c, len(m) - 1, min(m)) for c, m in matches.items())


def test_misspelt_and_common_names(spark, tmp_path):
    # Made-up customers: one person typed in four ways, and a name that a third of all customers share.
    rows = [(1, "Ana", "López", "Spain", 1), (2, " ana", "LÓPEZ", "spain ", 2), (3, "Ana", "Lópze", "Spain", 3),
            (4, "Ana", "Lopez", "Spain", 4), (5, "Ana", "López", "Peru", 5), (6, "Ana", None, "Spain", 6)]
    rows += [(100 + i, "Max", "Mustermann", None, 0) for i in range(500)]
    rows += [(1000 + i, f"N{i:04d}", f"Q{i:04d}", None, 0) for i in range(1000)]
    spark.createDataFrame(rows, tables.CUSTOMERS_SCHEMA).write.parquet(str(tmp_path / "shop_customers.parquet"))
    found = {r.CustomerID: (r.Matches, r.FirstCustomerID) for r in customers.customer_duplicates(spark, str(tmp_path)).collect()}
    assert {k: v for k, v in found.items() if k < 100} == {1: (3, 1), 2: (3, 1), 3: (2, 1), 4: (2, 1)}
    assert all(found[100 + i] == (499, 100) for i in range(500))


@pytest.mark.parametrize("least", [1, 2, 5, 9, 30])
def test_pairs_with_large_groups_set_aside(spark, least):
    members = sorted({(g, (g * 7 + i * i) % 23) for g in range(60) for i in range(2 + g % 9)}
                     | {(g, i) for g in range(60, 68) for i in range(23)})
    df = spark.createDataFrame(members, "g long, i long")
    groups = {}
    for g, i in members:
        groups.setdefault(g, []).append(i)
    counts = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    found = {(r.a, r.b): r.together for r in itemsets.frequent_pairs(df, "g", "i", least).collect()}
    assert found == {pair: n for pair, n in counts.items() if n >= least}


def test_active_customers_are_within_five_percent(spark, sf001, tmp_path):
    stored = str(tmp_path / "daily")
    found = {r.OrderDate: r[1:] for r in customers.active_customers_by_period(spark, sf001, stored).collect()}
    path = os.path.join(sf001, "shop_orders.parquet")
    exact = duckdb.sql(f"""
        WITH o AS (SELECT DISTINCT OrderDate, CustomerID FROM '{path}' WHERE CustomerID IS NOT NULL)
        SELECT d.OrderDate, count(DISTINCT o.CustomerID) FILTER (o.OrderDate > d.OrderDate - 7),
               count(DISTINCT o.CustomerID) FILTER (o.OrderDate > d.OrderDate - 30), count(DISTINCT o.CustomerID)
        FROM (SELECT DISTINCT OrderDate FROM o) d JOIN o ON o.OrderDate <= d.OrderDate AND o.OrderDate > d.OrderDate - 365
        GROUP BY d.OrderDate""").fetchall()
    assert len(exact) == len(found)
    for day, *counts in exact:
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[day], counts)), day

    # Any other period is answered from the stored sketches too, days without orders included.
    period = activity.distinct_in_period(spark.read.parquet(stored), "2022-02-10", "2022-05-01").first()[0]
    within = duckdb.sql(f"SELECT count(DISTINCT CustomerID) FROM '{path}' WHERE OrderDate BETWEEN '2022-02-10' AND '2022-05-01'")
    assert abs(period / within.fetchall()[0][0] - 1) < 0.05
    assert activity.distinct_in_period(spark.read.parquet(stored), "1999-01-01", "1999-12-31").first()[0] == 0


def test_days_without_orders_take_their_place(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = spark.createDataFrame([(day(0), 1), (day(0), 2), (day(6), 3), (day(7), 3), (day(7), None), (day(30), 9)], "d date, c long")
    counts = activity.distinct_up_to_each_day(activity.daily_sketches(rows, "d", "c"), {"week": 7, "one": 1, "five": 5}).collect()
    assert sorted(map(tuple, counts)) == [(day(0), 2, 2, 2), (day(6), 3, 1, 1), (day(7), 1, 1, 1), (day(30), 1, 1, 1)]


def test_changes_turn_the_old_load_into_the_new(spark, odd):
    new = tables.orders(spark, odd)
    old = new.where("OrderID % 7 <> 0").selectExpr(*[
        "if(OrderID % 5 = 0, null, Sales) AS Sales" if c == "Sales" else c for c in new.columns]).unionByName(
        new.limit(20).withColumn("OrderID", new.OrderID + 1_000_000_000_000))
    found = changes.load_changes(old, new, "OrderID")
    assert {r.Change for r in found.select("Change").distinct().collect()} == {"insert", "update", "delete"}
    after = changes.apply_changes(old, found, "OrderID")
    assert after.exceptAll(new).count() == 0 == new.exceptAll(after).count()
    assert changes.load_changes(new, new, "OrderID").count() == 0
