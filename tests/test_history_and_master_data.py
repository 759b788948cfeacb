"""Cohorts, version history, customer records, loading, dashboard totals, the
published database and the forecast, against hand-worked answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests import fixtures
from tillroll.plans import archive, customers, details, products, retail
from tillroll.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="tillroll-fixtures-"))


def test_cohorts(spark, small):
    got = {tuple(r) for r in customers.customer_retention_cohorts(spark, small).collect()}
    january, february, later = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 1, 1)
    assert got == {(january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (january, 2, 2, 1, 0.5),
                   (february, 0, 1, 1, 1.0), (later, 0, 2, 2, 1.0)}


def test_version_history(spark, small):
    rows = archive.order_version_history(spark, small).collect()
    first = sorted((r["Version"], r["ValidFrom"], r["ValidTo"], r["IsCurrent"], r["OrderStatus"])
                   for r in rows if r["OrderID"] == 1)
    opened, closed = dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 1, 9, 9)
    assert first == [(1, opened, closed, False, "Open"), (2, closed, None, True, "Closed")]
    assert len(rows) == 9 and sum(r["IsCurrent"] for r in rows) == 8


def test_current_versions_are_the_current_state(spark, odd):
    current = archive.order_version_history(spark, odd).where("IsCurrent").select("OrderID", "ValidFrom", "OrderStatus")
    state = archive.orders_current_state(spark, odd).select("OrderID", "CreationTime", "OrderStatus")
    assert sorted(map(str, map(tuple, current.collect()))) == sorted(map(str, map(tuple, state.collect())))


def test_customer_master(spark, small):
    rows = {r["Customer_ID"]: r for r in retail.retail_customer_master(spark, small).collect()}
    assert sorted(rows) == [7, 8, 9]
    assert (rows[7]["Email"], rows[7]["Address"], rows[7]["Zipcode"], rows[7]["Age"]) == (
        "a@example.com", "1 Elm St", 1234, 30)
    assert (rows[9]["Email"], rows[9]["Phone"]) == ("d@example.com", "3")


def test_quarantine_keeps_every_row_once(spark, small, tmp_path):
    # Made-up faults: a day that does not exist, a number with a space, a year zero.
    rows = [dict(zip(tables.RETAIL_RAW_COLUMNS, r)) for r in fixtures.retail_rows()]
    rows[0]["Date"], rows[1]["Age"], rows[2]["Date"] = "2/30/2023", " 30", "1/1/0000"
    folder = fixtures.write_tables(spark, str(tmp_path / "raw"), {"retail_raw": [tuple(r.values()) for r in rows]})
    root = str(tmp_path / "load")
    bad = retail.retail_load_quarantine(spark, folder, root)
    assert sorted((r["MissingColumns"], r["InvalidColumns"]) for r in bad.collect()) == [
        ("", "Age"), ("", "Date"), ("", "Date"), ("Email", ""), ("Phone", "")]
    loaded = spark.read.parquet(os.path.join(root, "loaded"))
    assert sorted(r["Transaction_ID"] for r in loaded.collect()) == [3, 4]
    assert dict(loaded.dtypes)["Date"] == "timestamp_ntz" and dict(loaded.dtypes)["Amount"] == "double"


def test_dashboard_totals(spark, small):
    rows = retail.retail_dashboard_extract(spark, small).collect()
    keys = [tuple(r)[:4] for r in rows]
    assert len(set(keys)) == len(keys)
    total = next(r for r in rows if tuple(r)[:4] == (None,) * 4)
    assert tuple(total)[4:] == (4, 3, 8, 86.0)
    usa = next(r for r in rows if tuple(r)[:4] == (None, "USA", None, None))
    assert tuple(usa)[4:] == (2, 1, 3, 25.0)


def test_monthly_sales_of_a_year(spark, small):
    assert [tuple(r) for r in retail.retail_monthly_sales_for_year(spark, small).collect()] == [(1, 41.0)]
    assert retail.retail_monthly_sales_for_year(spark, small, 1999).count() == 0


def test_published_databases_stay_apart(spark, small, odd):
    got = {r["ObjectName"]: (r["ObjectType"], r["Rows"]) for r in
           details.sales_database_publish(spark, small, "sales_a").collect()}
    assert got == {
        "orders": ("table", 8), "orders_archive": ("table", 3), "customers": ("table", 5), "employees": ("table", 6),
        "products": ("table", 5), "monthly_orders": ("table", 3), "monthly_summary": ("view", 4),
        "order_details": ("view", 8), "order_details_non_usa": ("view", 4)}
    details.sales_database_publish(spark, odd, "sales_b")
    assert spark.newSession().table("sales_a.order_details").count() == 8
    again = {r["ObjectName"]: r["Rows"] for r in details.sales_database_publish(spark, odd, "sales_a").collect()}
    assert again["order_details"] == tables.orders(spark, odd).count()


def test_forecast_continues_the_trend(spark, tmp_path):
    day = lambda month: dt.date(2023, month, 3)
    rows = [(m, 11, 1, 2, day(m), None, "Open", 1, 10 * m, dt.datetime(2023, m, 3)) for m in range(1, 5)]
    folder = fixtures.write_tables(spark, str(tmp_path), {"shop_orders": rows})
    got = {r["Month"].month: r["ForecastSales"] for r in products.monthly_sales_forecast(spark, folder).collect()}
    assert got == pytest.approx({5: 50.0, 6: 60.0, 7: 70.0})
