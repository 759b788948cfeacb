"""Every report returns exactly the columns and types its users rely on."""

from __future__ import annotations

import importlib

import pytest

MODULES = {"orders": "tillroll.plans.orders", "customers": "tillroll.plans.customers",
           "products": "tillroll.plans.products", "employees": "tillroll.plans.employees",
           "archive": "tillroll.plans.archive", "details": "tillroll.plans.details",
           "retail": "tillroll.plans.retail", "events": "tillroll.plans.events",
           "behaviour": "tillroll.plans.behaviour", "jobs": "tillroll.streaming.jobs"}

EXPECTED = [
    ("orders", "total_sales", "TotalSales bigint"),
    ("orders", "product_sales_totals", "ProductID bigint, TotalSales bigint"),
    ("orders", "customer_last_order", "CustomerID bigint, LastOrderDate date"),
    ("orders", "customer_big_order_counts", "CustomerID bigint, OrderCount bigint"),
    ("orders", "orders_product_total",
     "OrderID bigint, OrderDate date, ProductID bigint, TotalSalesByProduct bigint"),
    ("orders", "orders_product_status_total",
     "OrderID bigint, OrderDate date, ProductID bigint, OrderStatus string, "
     "TotalSalesByProductAndStatus bigint"),
    ("orders", "orders_grand_total", "OrderID bigint, OrderDate date, ProductID bigint, TotalSales bigint"),
    ("orders", "orders_grand_and_product_totals",
     "OrderID bigint, OrderDate date, ProductID bigint, TotalSales bigint, "
     "TotalSalesByProduct bigint"),
    ("orders", "product_sales_extremes",
     "OrderID bigint, ProductID bigint, Sales int, HighestSales int, LowestSales int, Diff int"),
    ("orders", "order_sales_rank", "OrderID bigint, OrderDate date, Sales int, RankSales int"),
    ("orders", "order_sales_dense_rank", "OrderID bigint, ProductID bigint, Sales int, SalesRank int"),
    ("orders", "top_sale_per_product", "OrderID bigint, ProductID bigint, Sales int, RankByProduct int"),
    ("orders", "order_sales_halves", "OrderID bigint, Sales int, Buckets int"),
    ("orders", "order_id_halves",
     "Buckets int, OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, "
     "OrderDate date, ShipDate date, OrderStatus string, Quantity int, Sales int, "
     "CreationTime timestamp_ntz"),
    ("orders", "order_sales_segments", "OrderID bigint, Sales int, Buckets int, SalesSegmentation string"),
    ("orders", "next_sales_by_ship_month", "OrderID bigint, ShipDate date, Sales int, NextSales int"),
    ("orders", "days_since_previous_order",
     "OrderID bigint, OrderDate date, PrevOrder date, DaysBetweenOrders int"),
    ("orders", "ship_duration_per_month", "ShipMonth int, ShippingDuration bigint"),
    ("orders", "order_ship_duration_by_month",
     "OrderID bigint, OrderDate date, ShipDate date, ShippingDuration bigint"),
    ("orders", "month_over_month_sales",
     "OrderMonth int, CurrentMonthSales bigint, PrevMonthSales bigint, MoM_Change bigint, "
     "MoM_Perc double"),
    ("orders", "monthly_summary", "OrderMonth date, TotalSales bigint, TotalOrders bigint, TotalQuantities bigint"),
    ("orders", "order_status_monthly_share",
     "OrderMonth date, OrderStatus string, Orders bigint, TotalSales bigint, OrderShare double"),
    ("orders", "monthly_running_total", "OrderMonth date, TotalSales bigint, RunningTotal bigint"),
    ("orders", "year_over_year_monthly_sales",
     "OrderMonth date, TotalSales bigint, PrevYearSales bigint, YoY_Perc double"),
    ("customers", "customer_sales_rank", "CustomerID bigint, CustomerSales bigint, CustomerRank int"),
    ("customers", "customer_summary",
     "CustomerID bigint, FirstName string, LastName string, TotalSales bigint, "
     "LastOrderDate date, CustomerRank int, CustomerSegments string"),
    ("customers", "lowest_two_customers", "CustomerID bigint, TotalSales bigint, RankByCustomer int"),
    ("customers", "customer_loyalty_rank", "CustomerID bigint, AvgDays bigint, CustomerRank int"),
    ("customers", "customer_order_gaps",
     "OrderID bigint, CustomerID bigint, OrderDate date, NextOrder date, DaysUntilNextOrder int"),
    ("customers", "customer_value_segments",
     "CustomerID bigint, LastOrderDate date, TotalOrders bigint, TotalSales bigint, "
     "RecencyTile int, FrequencyTile int, MonetaryTile int"),
    ("customers", "customer_full_name_score", "CustomerID bigint, FullName string, ScoreWithBonus int"),
    ("customers", "orders_of_german_customers",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("customers", "distinct_person_names", "FirstName string, LastName string"),
    ("products", "top_price_fraction_products", "Product string, Price int, DistRank double"),
    ("products", "products_above_average_price", "ProductID bigint, Price int, AvgPrice bigint"),
    ("products", "top_product_per_category",
     "Category string, ProductID bigint, Product string, TotalSales bigint"),
    ("products", "category_monthly_running_totals",
     "Category string, OrderMonth date, TotalSales bigint, RunningTotal bigint"),
    ("products", "approx_distinct_customers_per_month", "OrderMonth date, Customers bigint"),
    ("products", "approx_sales_quantiles_per_category",
     "Category string, Orders bigint, Q25 int, Q50 int, Q75 int"),
    ("products", "approx_frequent_products", "ProductID bigint, Orders bigint"),
    ("employees", "employee_ages",
     "EmployeeID bigint, FirstName string, LastName string, Department string, BirthDate date, "
     "Gender string, Salary int, ManagerID bigint, EmployeeAge int"),
    ("employees", "employee_direct_managers",
     "EmployeeID bigint, FirstName string, ManagerID bigint, ManagerFirstName string, "
     "ManagerLastName string"),
    ("employees", "employee_hierarchy_levels", "EmployeeID bigint, FirstName string, ManagerID bigint, Level int"),
    ("employees", "employee_unreachable", "EmployeeID bigint, ManagerID bigint"),
    ("employees", "manager_subtree_sales", "EmployeeID bigint, Level int, OwnSales bigint, TeamSales bigint"),
    ("employees", "female_paid_above_any_male",
     "EmployeeID bigint, FirstName string, LastName string, Department string, BirthDate date, "
     "Gender string, Salary int, ManagerID bigint"),
    ("employees", "female_paid_above_all_male",
     "EmployeeID bigint, FirstName string, LastName string, Department string, BirthDate date, "
     "Gender string, Salary int, ManagerID bigint"),
    ("employees", "salesperson_performance",
     "EmployeeID bigint, SalesName string, Department string, TotalOrders bigint, "
     "TotalSales bigint, DeptRank int"),
    ("archive", "archive_stale_versions",
     "rn int, OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, "
     "OrderDate date, ShipDate date, OrderStatus string, Quantity int, Sales int, "
     "CreationTime timestamp_ntz"),
    ("archive", "archive_latest_versions",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("archive", "orders_union_archive",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("archive", "orders_current_state",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("details", "order_details_view",
     "OrderID bigint, OrderDate date, Product string, Category string, CustomerName string, "
     "CustomerCountry string, SalesName string, Department string, Sales int, Quantity int"),
    ("details", "order_details_non_usa_view",
     "OrderID bigint, OrderDate date, Product string, Category string, CustomerName string, "
     "CustomerCountry string, SalesName string, Department string, Sales int, Quantity int"),
    ("details", "order_details_country_monthly",
     "CustomerCountry string, OrderMonth date, TotalSales bigint, TotalOrders bigint, "
     "TotalQuantities bigint"),
    ("details", "monthly_summary_view", "OrderMonth date, TotalSales bigint, TotalOrders bigint"),
    ("details", "monthly_orders_snapshot", "OrderMonth string, TotalOrders bigint"),
    ("details", "orders_orphan_references", "OrderID bigint, RefColumn string, RefValue bigint"),
    ("retail", "retail_clean",
     "Transaction_ID bigint, Customer_ID bigint, Name string, City string, State string, "
     "Zipcode bigint, Country string, Age bigint, Gender string, Income string, "
     "Customer_Segment string, Date timestamp_ntz, Total_Purchases bigint, Unit_Price double, "
     "Sales double, Product_Category string, Payment_Method string, Ratings string"),
    ("retail", "retail_shape", "Stage string, Rows bigint, Columns int"),
    ("retail", "retail_null_flags", "Column string, HasMissing boolean"),
    ("retail", "retail_column_info", "Position int, Column string, Type string, NonNull bigint"),
    ("retail", "retail_has_duplicates", "HasDuplicates boolean, ExtraRows bigint"),
    ("retail", "retail_describe",
     "Column string, Count bigint, Mean double, Std double, Min double, Q25 double, Q50 double, "
     "Q75 double, Max double"),
    ("retail", "retail_describe_approx",
     "Column string, Count bigint, Mean double, Std double, Min double, Q25 double, Q50 double, "
     "Q75 double, Max double"),
    ("retail", "retail_income_counts", "Income string, CustomerCount bigint"),
    ("retail", "retail_country_share", "Country string, CustomerCount bigint, SharePct double"),
    ("retail", "retail_monthly_sales_2023", "Month int, Sales double"),
    ("retail", "retail_monthly_sales_by_year", "Year int, Month int, Sales double, Transactions bigint"),
    ("retail", "retail_segment_gender_counts", "Customer_Segment string, Female bigint, Male bigint"),
    ("retail", "retail_head_rows",
     "Transaction_ID bigint, Customer_ID bigint, Name string, City string, State string, "
     "Zipcode bigint, Country string, Age bigint, Gender string, Income string, "
     "Customer_Segment string, Date timestamp_ntz, Total_Purchases bigint, Unit_Price double, "
     "Sales double, Product_Category string, Payment_Method string, Ratings string"),
    ("retail", "retail_category_values", "Column string, Value string"),
    ("retail", "retail_customer_profile",
     "Customer_ID bigint, Transactions bigint, TotalSales double, FirstDate timestamp_ntz, "
     "LastDate timestamp_ntz"),
    ("retail", "retail_monthly_country_sales",
     "Country string, Month date, Sales double, PrevMonthSales double, MoM_Perc double"),
    ("customers", "customer_retention_cohorts",
     "CohortMonth date, MonthNumber int, CohortCustomers bigint, ActiveCustomers bigint, ActiveShare double"),
    ("archive", "order_version_history",
     "OrderID bigint, Version int, ValidFrom timestamp_ntz, ValidTo timestamp_ntz, IsCurrent boolean, "
     "ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, ShipDate date, "
     "OrderStatus string, Quantity int, Sales int"),
    ("products", "monthly_sales_forecast", "Category string, Month date, ForecastSales double"),
    ("details", "sales_database_publish", "ObjectName string, ObjectType string, Rows bigint, Columns int"),
    ("retail", "retail_monthly_sales_for_year", "Month int, Sales double"),
    ("retail", "retail_dashboard_extract",
     "Month date, Country string, Product_Category string, Customer_Segment string, Transactions bigint, "
     "Customers bigint, Units bigint, Sales double"),
    ("retail", "retail_customer_master",
     "Customer_ID bigint, Name string, Email string, Phone string, Address string, City string, State string, "
     "Zipcode bigint, Country string, Age bigint, Gender string, Income string, Customer_Segment string"),
    ("customers", "customer_duplicates", "CustomerID bigint, Matches bigint, FirstCustomerID bigint"),
    ("products", "products_bought_together",
     "ProductID bigint, OtherProductID bigint, Customers bigint, Support double, Confidence double, "
     "Lift double"),
    ("archive", "order_status_at_month_ends", "ReportDate date, OrderStatus string, Orders bigint, Sales bigint"),
    ("customers", "active_customers_by_period", "OrderDate date, Customers7 bigint, Customers30 bigint, Customers365 bigint"),
    ("events", "user_sessions", "user_id bigint, SessionStart timestamp_ntz, SessionEnd timestamp_ntz, Events bigint"),
    ("events", "user_purchase_funnel", "Step int, EventType string, Users bigint"),
    ("archive", "orders_load_changes",
     "OrderID bigint, Change string, ChangedColumns string, ProductID bigint, CustomerID bigint, "
     "SalesPersonID bigint, OrderDate date, ShipDate date, OrderStatus string, Quantity int, "
     "Sales int, CreationTime timestamp_ntz"),
    ("products", "category_unusual_sales_days", "Category string, SalesDate date, DailySales bigint, TypicalSales double, Spread double"),
    ("jobs", "orders_stream_later_versions",
     "OrderID bigint, OrderTime timestamp_ntz, OrderStatus string, Sales int, "
     "VersionTime timestamp_ntz, VersionStatus string, VersionSales int"),
    ("behaviour", "customer_reorder_prediction", "CustomerID bigint, ReorderProbability double"),
    ("jobs", "orders_stream_ingest",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("jobs", "orders_stream_monthly_summary",
     "OrderMonth date, TotalSales bigint, TotalOrders bigint, TotalQuantities bigint"),
    ("jobs", "archive_stream_upsert_latest",
     "OrderID bigint, ProductID bigint, CustomerID bigint, SalesPersonID bigint, OrderDate date, "
     "ShipDate date, OrderStatus string, Quantity int, Sales int, CreationTime timestamp_ntz"),
    ("jobs", "retail_stream_clean",
     "Transaction_ID bigint, Customer_ID bigint, Name string, City string, State string, "
     "Zipcode bigint, Country string, Age bigint, Gender string, Income string, "
     "Customer_Segment string, Date timestamp_ntz, Total_Purchases bigint, Unit_Price double, "
     "Sales double, Product_Category string, Payment_Method string, Ratings string"),
]


@pytest.mark.parametrize("module,name,columns", EXPECTED, ids=[e[1] for e in EXPECTED])
def test_report_columns(spark, sf0001, module, name, columns):
    report = getattr(importlib.import_module(MODULES[module]), name)
    df = report(spark, sf0001)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == columns
