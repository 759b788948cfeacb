"""Declared schemas and readers for the order system, retail and event tables.

Tables live as ``<folder>/<name>.parquet``, or in a database of the catalog:
``catalog:sales`` in place of a folder reads ``sales.<name>``.  Reading with a declared schema
keeps types stable (dates stay dates, timestamps stay zone-free) and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_COLUMNS = [
    "OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate", "ShipDate",
    "OrderStatus", "Quantity", "Sales", "CreationTime",
]

ORDERS_SCHEMA = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("ProductID", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("SalesPersonID", T.LongType()),
    T.StructField("OrderDate", T.DateType()),
    T.StructField("ShipDate", T.DateType()),
    T.StructField("OrderStatus", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Sales", T.IntegerType()),
    T.StructField("CreationTime", T.TimestampNTZType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Score", T.IntegerType()),
])

EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("BirthDate", T.DateType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Salary", T.IntegerType()),
    T.StructField("ManagerID", T.LongType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("ProductID", T.LongType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Price", T.IntegerType()),
])

# Raw retail export: every column is text, in file order.
RETAIL_RAW_COLUMNS = [
    "Transaction_ID", "Customer_ID", "Name", "Email", "Phone", "Address", "City", "State", "Zipcode",
    "Country", "Age", "Gender", "Income", "Customer_Segment", "Date", "Year", "Month", "Time",
    "Total_Purchases", "Amount", "Total_Amount", "Product_Category", "Payment_Method", "Order_Status",
    "Ratings",
]
RETAIL_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RETAIL_RAW_COLUMNS])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "shop_orders_archive": ORDERS_SCHEMA,
    "shop_orders_feed": T.StructType([*ORDERS_SCHEMA.fields, T.StructField("ArrivalBatch", T.LongType())]),
    "shop_customers": CUSTOMERS_SCHEMA,
    "shop_employees": EMPLOYEES_SCHEMA,
    "shop_products": PRODUCTS_SCHEMA,
    "retail_raw": RETAIL_RAW_SCHEMA,
    "events": EVENTS_SCHEMA,
}


# Marks a database of the catalog where a folder is expected.
CATALOG = "catalog:"


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables use their declared schema."""
    if folder.startswith(CATALOG):
        return spark.table(f"`{folder.removeprefix(CATALOG)}`.`{name}`")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def orders_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders_archive")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_customers")


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_employees")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_products")


def retail_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_raw")


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
