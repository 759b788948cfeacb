"""Reports on the small hand-made tables against hand-worked answers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests import fixtures
from tillroll.plans import archive, customers, details, employees, orders, products, retail


@pytest.fixture(scope="module")
def small(spark):
    return fixtures.write_tables(spark, tempfile.mkdtemp(prefix="tillroll-fixtures-"))


def by(df, key, *cols):
    return {r[key]: (tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]]) for r in df.collect()}


def test_totals(spark, small):
    assert orders.total_sales(spark, small).collect()[0]["TotalSales"] == 295
    assert by(orders.product_sales_totals(spark, small), "ProductID", "TotalSales") == {11: 115, 12: 90, 13: 80, 99: 10}
    assert by(orders.customer_big_order_counts(spark, small), "CustomerID", "OrderCount") == {
        1: 2, 2: 2, 3: 1, 4: 0, 9: 0}


def test_ranks_with_ties_and_nulls(spark, small):
    assert by(orders.order_sales_rank(spark, small), "OrderID", "RankSales") == {
        1: 3, 2: 3, 3: 6, 4: 2, 5: 1, 6: 5, 7: 7, 8: 8}
    assert by(orders.order_sales_dense_rank(spark, small), "OrderID", "SalesRank") == {
        1: 3, 2: 3, 3: 5, 4: 2, 5: 1, 6: 4, 7: 6, 8: 7}


def test_segments_split_ties_by_order_id(spark, small):
    seg = by(orders.order_sales_segments(spark, small), "OrderID", "SalesSegmentation")
    assert {k for k, v in seg.items() if v == "High"} == {1, 4, 5}
    assert {k for k, v in seg.items() if v == "Medium"} == {2, 3, 6}
    assert {k for k, v in seg.items() if v == "Low"} == {7, 8}


def test_top_sale_per_product(spark, small):
    assert sorted(r["OrderID"] for r in orders.top_sale_per_product(spark, small).collect()) == [1, 4, 5, 7]


def test_lowest_two_customers(spark, small):
    rows = customers.lowest_two_customers(spark, small).orderBy("RankByCustomer").collect()
    assert [(r["CustomerID"], r["TotalSales"], r["RankByCustomer"]) for r in rows] == [(4, None, 1), (9, 10, 2)]


def test_stale_versions(spark, small):
    rows = archive.archive_stale_versions(spark, small).collect()
    assert [(r["OrderID"], r["OrderStatus"], r["rn"]) for r in rows] == [(1, "Open", 2)]


def test_cume_dist_and_average(spark, small):
    rows = products.top_price_fraction_products(spark, small).collect()
    assert [(r["Product"], r["DistRank"]) for r in rows] == [("Safe", 0.2)]
    assert by(products.products_above_average_price(spark, small), "ProductID", "AvgPrice") == {12: 21, 13: 21, 15: 21}


def test_ship_durations_and_month_over_month(spark, small):
    assert by(orders.ship_duration_per_month(spark, small), "ShipMonth", "ShippingDuration") == {
        None: None, 1: 3, 2: 4, 3: 2}
    got = {r["OrderMonth"]: (r["CurrentMonthSales"], r["PrevMonthSales"], r["MoM_Change"], r["MoM_Perc"])
           for r in orders.month_over_month_sales(spark, small).collect()}
    assert got == {None: (80, None, None, None), 1: (90, 80, 10, 12.5), 2: (90, 90, 0, 0.0), 3: (35, 90, -55, -61.1)}


def test_loyalty_and_running_total(spark, small):
    assert by(customers.customer_loyalty_rank(spark, small), "CustomerID", "AvgDays", "CustomerRank") == {
        2: (21, 1), 1: (27, 2), 3: (None, 3), 4: (None, 3), 9: (None, 3)}
    running = [r["RunningTotal"] for r in orders.monthly_running_total(spark, small).orderBy("OrderMonth").collect()]
    assert running == [110, 250, 285, 295]


def test_set_operations_and_semi_join(spark, small):
    assert customers.distinct_person_names(spark, small).count() == 9
    assert archive.orders_union_archive(spark, small).count() == 9
    assert sorted(r["OrderID"] for r in customers.orders_of_german_customers(spark, small).collect()) == [1, 3, 6]


def test_quantified_comparisons(spark, small):
    assert sorted(r["EmployeeID"] for r in employees.female_paid_above_any_male(spark, small).collect()) == [1, 3]
    assert [r["EmployeeID"] for r in employees.female_paid_above_all_male(spark, small).collect()] == [1]


def test_all_comparison_edge_cases(spark, tmp_path):
    # No male rows: every female row passes, even one without a salary.
    no_men = [r for r in fixtures.EMPLOYEES if r[5] != "M"]
    folder = fixtures.write_tables(spark, str(tmp_path / "a"), {"shop_employees": no_men})
    assert sorted(r["EmployeeID"] for r in employees.female_paid_above_all_male(spark, folder).collect()) == [1, 3, 5, 6]
    assert employees.female_paid_above_any_male(spark, folder).count() == 0
    # A male row without a salary: no row passes ALL.
    unknown_pay = fixtures.EMPLOYEES + [(7, "Max", "Ode", "IT", dt.date(1980, 1, 1), "M", None, 1)]
    folder = fixtures.write_tables(spark, str(tmp_path / "b"), {"shop_employees": unknown_pay})
    assert employees.female_paid_above_all_male(spark, folder).count() == 0


def test_hierarchy(spark, small):
    assert by(employees.employee_hierarchy_levels(spark, small), "EmployeeID", "Level") == {
        1: 1, 2: 2, 3: 2, 4: 3, 5: 4}
    assert [r["EmployeeID"] for r in employees.employee_unreachable(spark, small).collect()] == [6]
    team = by(employees.manager_subtree_sales(spark, small), "EmployeeID", "OwnSales", "TeamSales")
    # own sales: 2 -> 40+30+10, 3 -> 40+35, 4 -> 60, 5 -> NULL sales only
    assert team == {1: (0, 215), 2: (80, 140), 3: (75, 75), 4: (60, 60), 5: (0, 0)}


def test_hierarchy_deeper_than_the_cap_fails(spark, tmp_path):
    chain = [(1, "A", "B", "X", dt.date(1980, 1, 1), "F", 1, None)]
    chain += [(i, "A", "B", "X", dt.date(1980, 1, 1), "F", 1, i - 1) for i in range(2, 8)]
    folder = fixtures.write_tables(spark, str(tmp_path / "deep"), {"shop_employees": chain})
    assert employees.employee_hierarchy_levels(spark, folder, max_level=7).count() == 7
    with pytest.raises(Exception):
        employees.employee_hierarchy_levels(spark, folder, max_level=6).collect()


def test_ages_count_year_boundaries(spark, small):
    ages = by(employees.employee_ages(spark, small, as_of=dt.date(2025, 1, 1)), "EmployeeID", "EmployeeAge")
    assert ages[1] == 55


def test_customer_summary(spark, small):
    got = by(customers.customer_summary(spark, small), "CustomerID", "TotalSales", "CustomerRank", "CustomerSegments")
    assert got == {1: (105, 1, "High"), 2: (100, 2, "Medium"), 3: (80, 3, "Low"), 4: (None, 5, "Low"),
                   5: (None, None, None)}


def test_order_details_names_and_filter(spark, small):
    names = by(details.order_details_view(spark, small), "OrderID", "CustomerName")
    assert len(names) == 8 and names[7] == " " and names[2] == "Ben "
    assert sorted(r["OrderID"] for r in details.order_details_non_usa_view(spark, small).collect()) == [1, 3, 5, 6]


def test_snapshot_counts(spark, small):
    got = by(details.monthly_orders_snapshot(spark, small), "OrderMonth", "TotalOrders")
    assert got == {"January": 5, "February": 2, "March": 1}


def test_retail_cleaning(spark, small):
    shape = by(retail.retail_shape(spark, small), "Stage", "Rows", "Columns")
    assert shape == {"raw": (7, 25), "complete": (5, 25), "clean": (4, 18)}
    rows = {r["Transaction_ID"]: r for r in retail.retail_clean(spark, small).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[2]["Age"] == 30 and rows[2]["Zipcode"] == 1234
    assert rows[1]["Date"] == dt.datetime(2023, 1, 5)


def test_retail_describe(spark, small):
    sales = {r["Column"]: r for r in retail.retail_describe(spark, small).collect()}["Sales"]
    assert sales["Mean"] == 21.5
    assert (sales["Q25"], sales["Q50"], sales["Q75"]) == (13.75, 17.5, 25.25)


def test_chart_aggregates(spark, small):
    assert by(retail.retail_income_counts(spark, small), "Income", "CustomerCount") == {"High": 1, "Low": 3}
    assert by(retail.retail_country_share(spark, small), "Country", "SharePct") == {
        "Germany": 25.0, "UK": 25.0, "USA": 50.0}
    assert by(retail.retail_monthly_sales_2023(spark, small), "Month", "Sales") == {1: 25.0, 2: 20.0}
    assert by(retail.retail_segment_gender_counts(spark, small), "Customer_Segment", "Female", "Male") == {
        "Premium": (1, 0), "Regular": (1, 2)}
