"""Published objects: the order details views, the monthly summary view, the
monthly snapshot table, and validation of order references."""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions import month_name, month_start
from tillroll.operators import joins
from tillroll.sources import catalog, tables

ORDER_DETAILS_VIEW = "order_details"
ORDER_DETAILS_NON_USA_VIEW = "order_details_non_usa"
MONTHLY_SUMMARY_VIEW = "monthly_summary_view"
MONTHLY_ORDERS_SNAPSHOT = "monthly_orders_snapshot"


# Order columns that point at another table, with that table and its key.
REFERENCES = [
    ("ProductID", "shop_products", "ProductID"),
    ("CustomerID", "shop_customers", "CustomerID"),
    ("SalesPersonID", "shop_employees", "EmployeeID"),
]

# A missing name part reads as '', and the space between the parts always stays.
FULL_NAME = "concat(coalesce({0}.FirstName, ''), ' ', coalesce({0}.LastName, ''))"

# Columns of the order details: the table each comes from and how it is made.
DETAILS = {
    "OrderID": ("shop_orders", "{0}.OrderID"),
    "OrderDate": ("shop_orders", "{0}.OrderDate"),
    "Product": ("shop_products", "{0}.Product"),
    "Category": ("shop_products", "{0}.Category"),
    "CustomerName": ("shop_customers", FULL_NAME),
    "CustomerCountry": ("shop_customers", "{0}.Country"),
    "SalesName": ("shop_employees", FULL_NAME),
    "Department": ("shop_employees", "{0}.Department"),
    "Sales": ("shop_orders", "{0}.Sales"),
    "Quantity": ("shop_orders", "{0}.Quantity"),
}


def details_query(source: Callable[[str], str], columns: list[str] | None = None) -> str:
    """SQL for the order details, joining only the tables its ``columns`` need.

    ``source`` gives the SQL that names a table's rows.
    """
    made = {name: DETAILS[name] for name in columns or DETAILS}
    selected = ", ".join(f"{text.format(table)} AS {name}" for name, (table, text) in made.items())
    query = f"SELECT {selected} FROM {source('shop_orders')} AS shop_orders"
    needed = {table for table, _ in made.values()}
    for column, table, key in REFERENCES:
        if table in needed:
            query += f" LEFT JOIN {source(table)} AS {table} ON shop_orders.{column} = {table}.{key}"
    return query


def non_usa_query(source: Callable[[str], str]) -> str:
    """SQL for the details of orders whose customer has a country other than the USA."""
    return f"SELECT * FROM ({details_query(source)}) WHERE CustomerCountry <> 'USA'"


def monthly_summary_query(source: Callable[[str], str]) -> str:
    """SQL for monthly sales and order counts."""
    return f"""
        SELECT trunc(OrderDate, 'MM') AS OrderMonth, CAST(sum(Sales) AS BIGINT) AS TotalSales,
               count(OrderID) AS TotalOrders
        FROM {source("shop_orders")} GROUP BY trunc(OrderDate, 'MM')"""


def files_in(tables_dir: str) -> Callable[[str], str]:
    """A source for the queries above that reads the files of ``tables_dir``."""
    return functools.partial(catalog.files_of, tables_dir)


def order_details_view(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """Publish ``order_details`` over the four tables and read it."""
    return catalog.publish_view(spark, ORDER_DETAILS_VIEW, details_query(files_in(tables_dir)), stored)


def order_details_non_usa_view(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """Publish ``order_details_non_usa`` (customers outside the USA) and read it.

    The comparison is exact; orders without a known country are left out.
    """
    return catalog.publish_view(spark, ORDER_DETAILS_NON_USA_VIEW, non_usa_query(files_in(tables_dir)), stored)


def order_details_country_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, orders and quantity per customer country, over the order details."""
    details = spark.sql(details_query(files_in(tables_dir), ["CustomerCountry", "OrderDate", "Sales", "Quantity"]))
    return details.groupBy("CustomerCountry", month_start("OrderDate").alias("OrderMonth")).agg(
        F.sum("Sales").cast("long").alias("TotalSales"),
        F.count(F.lit(1)).cast("long").alias("TotalOrders"),
        F.sum("Quantity").cast("long").alias("TotalQuantities"),
    )


def monthly_summary_view(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """Publish (or redefine) ``monthly_summary_view`` and read it.

    It has monthly sales and order counts, without the quantity.
    """
    return catalog.publish_view(spark, MONTHLY_SUMMARY_VIEW, monthly_summary_query(files_in(tables_dir)), stored)


def orders_per_month_name(o: DataFrame) -> DataFrame:
    """Order count per English month name; the same month of all years merges."""
    return o.groupBy(month_name("OrderDate").alias("OrderMonth")).agg(
        F.count("OrderID").cast("long").alias("TotalOrders"))


def build_monthly_orders_snapshot(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """First build of the snapshot table; fails if the name is already taken."""
    location = location or session.fresh_dir(spark, MONTHLY_ORDERS_SNAPSHOT)
    return catalog.create_table_as(spark, MONTHLY_ORDERS_SNAPSHOT,
                                   orders_per_month_name(tables.orders(spark, tables_dir)), location)


def monthly_orders_snapshot(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild the snapshot table from current orders and read it."""
    location = location or session.fresh_dir(spark, MONTHLY_ORDERS_SNAPSHOT)
    return catalog.refresh_table(spark, MONTHLY_ORDERS_SNAPSHOT,
                                 orders_per_month_name(tables.orders(spark, tables_dir)), location)


def orders_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL order reference that matches no row of its table.

    References are made distinct before they are matched, so only the few that
    match nothing are looked up in the orders.
    """
    orders = tables.orders(spark, tables_dir)

    def orphans(column: str, table: str, key: str) -> DataFrame:
        known = tables.read_table(spark, tables_dir, table).select(F.col(key).alias(column))
        missing = orders.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
        return orders.join(joins.bounded_broadcast(session.materialize(missing)), column, "left_semi").select(
            "OrderID", F.lit(column).alias("RefColumn"), F.col(column).alias("RefValue"))

    return functools.reduce(DataFrame.unionByName, [orphans(*reference) for reference in REFERENCES])


def publish_sales_database(spark: SparkSession, tables_dir: str, database: str, location: str | None = None) -> dict[str, str]:
    """Store the sales tables, a monthly snapshot and the reporting views in ``database``.

    Rows are kept below ``location`` (the session's warehouse folder unless
    given), each time in new folders.  Earlier objects of the same names are replaced.  The views are stored as
    definitions over the database's own tables.  Returns each object's kind.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    kinds, run = {}, uuid.uuid4().hex[:12]
    root = posixpath.join(location or spark.conf.get("spark.sql.warehouse.dir"), f"{database}-{run}")

    def store(name: str, df: DataFrame) -> None:
        catalog.refresh_table(spark, f"{database}.{name}", df, posixpath.join(root, name))
        kinds[name] = "table"

    for table in ["shop_orders", "shop_orders_archive", "shop_customers", "shop_employees", "shop_products"]:
        store(table.removeprefix("shop_"), tables.read_table(spark, tables_dir, table))
    store("monthly_orders", orders_per_month_name(spark.table(f"`{database}`.orders")))
    source = lambda table: f"`{database}`.{table.removeprefix('shop_')}"
    for name, query in {"monthly_summary": monthly_summary_query, "order_details": details_query,
                        "order_details_non_usa": non_usa_query}.items():
        catalog.publish_view(spark, f"{database}.{name}", query(source), stored=True)
        kinds[name] = "view"
    return kinds


def sales_database_publish(spark: SparkSession, tables_dir: str, database: str = "sales",
                           location: str | None = None) -> DataFrame:
    """Publish the sales database and list its objects as another session sees them."""
    kinds = publish_sales_database(spark, tables_dir, database, location)
    reader = spark.newSession()
    found = []
    for name, kind in kinds.items():
        df = reader.table(f"`{database}`.{name}")
        found.append((name, kind, df.count(), len(df.columns)))
    return spark.createDataFrame(found, "ObjectName string, ObjectType string, Rows bigint, Columns int")
