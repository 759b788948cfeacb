"""Views, snapshot tables, keyed upserts and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.oracle import assert_same_bag
from tillroll.operators import cleaning
from tillroll.plans import archive, details, orders, retail
from tillroll.session import build_session
from tillroll.sources import catalog, csv, keyed, tables


def test_view_reads_current_rows_and_snapshot_does_not(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    view = details.monthly_summary_view(spark, folder)
    assert view.columns == ["OrderMonth", "TotalSales", "TotalOrders"]
    snap = details.monthly_orders_snapshot(spark, folder, location=str(tmp_path / "snap1"))
    before = {r["OrderMonth"]: r["TotalOrders"] for r in snap.collect()}
    extra = [(100, 11, 1, 2, dt.date(2023, 3, 9), None, "Open", 1, 5, dt.datetime(2023, 3, 9))]
    spark.createDataFrame(extra, tables.ORDERS_SCHEMA).write.mode("append").parquet(
        os.path.join(folder, "shop_orders.parquet"))
    march = dt.date(2023, 3, 1)
    after = {r["OrderMonth"]: r["TotalOrders"] for r in spark.table(details.MONTHLY_SUMMARY_VIEW).collect()}
    assert after[march] == 2
    assert {r["OrderMonth"]: r["TotalOrders"] for r in spark.table(details.MONTHLY_ORDERS_SNAPSHOT).collect()} == before
    rebuilt = details.monthly_orders_snapshot(spark, folder, location=str(tmp_path / "snap2"))
    assert {r["OrderMonth"]: r["TotalOrders"] for r in rebuilt.collect()}["March"] == 2


def test_view_replaces_an_earlier_definition(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    catalog.publish_view(spark, details.MONTHLY_SUMMARY_VIEW,
                         "SELECT trunc(OrderDate, 'MM') AS OrderMonth, sum(Quantity) AS TotalQuantities "
                         f"FROM {catalog.files_of(folder, 'shop_orders')} GROUP BY 1")
    assert "TotalQuantities" in spark.table(details.MONTHLY_SUMMARY_VIEW).columns
    details.monthly_summary_view(spark, folder)
    assert "TotalQuantities" not in spark.table(details.MONTHLY_SUMMARY_VIEW).columns


def test_first_snapshot_build_fails_when_name_taken(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    details.monthly_orders_snapshot(spark, folder, location=str(tmp_path / "s1"))
    with pytest.raises(ValueError):
        details.build_monthly_orders_snapshot(spark, folder, location=str(tmp_path / "s2"))


def test_current_state_upsert_is_idempotent_and_live_wins_ties(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    root = str(tmp_path / "current")
    first = archive.orders_current_state(spark, folder, root=root).collect()
    again = archive.merge_current_state(spark, tables.orders(spark, folder), tables.orders_archive(spark, folder), root)
    cols = tables.ORDER_COLUMNS
    assert_same_bag(cols, first, again.columns, again.collect(), "rerun")
    by_id = {r["OrderID"]: r for r in first}
    assert by_id[1]["OrderStatus"] == "Closed"  # newer archive version replaces the live row
    assert len(by_id) == 8


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    # Made-up text values, including an embedded quote, comma and line break.
    rows = [(1, 'He said "hi", then\nleft', " padded "), (2, "a,b", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = str(tmp_path / "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema, null_texts=[], multi_line=True)
    assert sorted(back.collect()) == sorted(df.collect())
    csv.write_csv(df.where("id = 1"), path)
    assert csv.read_csv(spark, path, df.schema, null_texts=[], multi_line=True).count() == 1


def test_retail_clean_export_round_trips(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    exported = retail.retail_clean(spark, odd, output=out)
    expected = retail.cleaned(spark, odd)
    assert_same_bag(exported.columns, exported.collect(), expected.columns, expected.collect(), "export")


def test_retail_clean_stops_on_unparsable_values(spark, tmp_path):
    bad = fixtures.retail_rows()
    bad[0] = tuple("12abc" if c == "Age" else v for c, v in zip(tables.RETAIL_RAW_COLUMNS, bad[0]))
    folder = fixtures.write_tables(spark, str(tmp_path / "bad"), {"retail_raw": bad})
    with pytest.raises(Exception):
        retail.cleaned(spark, folder).collect()
    bad_date = fixtures.retail_rows()
    bad_date[0] = tuple("2023-01-05" if c == "Date" else v for c, v in zip(tables.RETAIL_RAW_COLUMNS, bad_date[0]))
    folder = fixtures.write_tables(spark, str(tmp_path / "bad_date"), {"retail_raw": bad_date})
    with pytest.raises(Exception):
        retail.cleaned(spark, folder).collect()


def test_missing_texts_are_exact(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",), (None,), ("",), ("#N/A",)], "v string")
    flags = [r[0] for r in df.select(cleaning.is_missing("v")).collect()]
    assert flags == [True, False, False, True, True, True]


def test_numbers_compare_as_numbers_when_deduplicating(spark):
    df = spark.createDataFrame([("7", "x"), ("7.0", "x"), ("7.00", "x"), ("7.5", "x")],
                               "Transaction_ID string, Name string")
    assert cleaning.deduplicate(df, ["Transaction_ID"]).count() == 2
    assert df.select(F.col("Transaction_ID")).distinct().count() == 4


def test_views_keep_their_own_folders(spark, tmp_path):
    one, two = (fixtures.write_tables(spark, str(tmp_path / name)) for name in "ab")
    extra = [(100, 11, 1, 2, dt.date(2023, 3, 9), None, "Open", 1, 5, dt.datetime(2023, 3, 9))]
    spark.createDataFrame(extra, tables.ORDERS_SCHEMA).write.mode("append").parquet(os.path.join(two, "shop_orders.parquet"))
    details.order_details_view(spark, one)
    details.monthly_summary_view(spark, two)
    rows = spark.table(details.ORDER_DETAILS_VIEW).count()
    assert rows == tables.orders(spark, one).count() == tables.orders(spark, two).count() - 1


def test_stored_view_is_seen_by_other_sessions(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    query = details.details_query(details.files_in(folder))
    catalog.publish_view(spark, "order_details_for_all", query, stored=True)
    try:
        assert spark.newSession().table("order_details_for_all").count() == tables.orders(spark, folder).count()
    finally:
        catalog.drop_if_exists(spark, "order_details_for_all")


def test_keyed_table_keeps_the_newest_rows_and_repeats_a_load_safely(spark, tmp_path):
    root, schema = str(tmp_path / "keyed"), "id long, version int, v string"
    rows = lambda ids, version, v: spark.createDataFrame([(i, version, v) for i in ids], schema)
    stored = lambda: {r.id: (r.version, r.v) for r in keyed.read_table(spark, root, rows([], 0, "").schema).collect()}
    assert keyed.read_table(spark, root, rows([], 0, "").schema) is None
    keyed.upsert_latest(spark, root, rows(range(10), 1, "a"), "id", "version", load=0)
    for _ in range(2):  # the second time as after a failure
        keyed.upsert_latest(spark, root, rows(range(5, 12), 2, "b"), "id", "version", load=1)
        assert stored() == {**dict.fromkeys(range(5), (1, "a")), **dict.fromkeys(range(5, 12), (2, "b"))}
    keyed.upsert_latest(spark, root, rows(range(12), 2, "c"), "id", "version")
    assert stored() == {**dict.fromkeys(range(5), (2, "c")), **dict.fromkeys(range(5, 12), (2, "b"))}


def test_current_state_takes_later_live_orders_and_live_wins_late(spark, tmp_path):
    folder, root = fixtures.write_tables(spark, str(tmp_path / "t")), str(tmp_path / "current")
    live, archived = tables.orders(spark, folder), tables.orders_archive(spark, folder)
    archive.merge_current_state(spark, live.limit(0), archived, root)  # a run that never got to the live orders
    extra = [(100, 11, 1, 2, dt.date(2023, 3, 9), None, "Open", 1, 5, dt.datetime(2023, 3, 9))]
    late = archived.where("OrderID = 1").orderBy(F.desc("CreationTime")).limit(1).withColumn("OrderStatus", F.lit("Live"))
    live = live.unionByName(spark.createDataFrame(extra, tables.ORDERS_SCHEMA)).unionByName(late)
    found = {r.OrderID: r for r in archive.merge_current_state(spark, live, archived, root).collect()}
    assert len(found) == 9 and found[100].Sales == 5 and found[1].OrderStatus == "Live"


def test_typed_csv_reads_missing_texts_as_null(spark, tmp_path):
    path = str(tmp_path / "typed")
    spark.createDataFrame([("1", "a"), ("NA", "NaN"), ("7", None)], "n string, t string").write.option("header", "true").csv(path)
    schema = spark.createDataFrame([], "n int, t string").schema
    assert sorted(map(tuple, csv.read_csv(spark, path, schema).collect()), key=str) == [(1, "a"), (7, None), (None, None)]


def test_session_keeps_the_callers_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_reports_read_catalog_tables(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "t"))
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_catalog")
    for name in ["shop_orders", "shop_products", "shop_customers", "shop_employees"]:
        catalog.refresh_table(spark, f"shop_catalog.{name}", tables.read_table(spark, folder, name), str(tmp_path / name))
    assert orders.total_sales(spark, "catalog:shop_catalog").first()["TotalSales"] == 295
    assert details.order_details_view(spark, "catalog:shop_catalog").count() == 8


def test_cleaning_takes_the_columns_of_another_export(spark):
    # Made-up rows: two copies that differ in a dropped column, and one without a price.
    raw = spark.createDataFrame([("1.0", "2.50", "2024-03-01", "x"), ("1", "2.5", "2024-03-01", "y"),
                                 ("2", "NA", "2024-03-02", "z")], "id string, price string, day string, note string")
    got = cleaning.clean(raw, dropped=["note"], whole_numbers=["id"], amounts=["price"], dates={"day": "yyyy-MM-dd"},
                         renames={"price": "cost"})
    assert got.columns == ["id", "cost", "day"]
    assert [tuple(r) for r in got.collect()] == [(1, 2.5, dt.datetime(2024, 3, 1))]
