"""Order-level reports over ``shop_orders``: totals, ranks, buckets, neighbours,
shipping durations and monthly summaries.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Totals "over" a group are computed as a grouped aggregate joined back (partial
aggregation keeps hot products or customers cheap); orderings of all orders
use :mod:`tillroll.operators.ordering`.  Plain windows appear only over small
aggregates (one row per month or per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import day_diff, int_div, month_number, month_start, percent_change
from tillroll.operators import joins, ordering, ranking
from tillroll.operators.ordering import sort_keys
from tillroll.sources import tables


# ---------------------------------------------------------------------------
# totals

def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales across all orders (NULL when no order has sales)."""
    return tables.orders(spark, tables_dir).agg(F.sum("Sales").cast("long").alias("TotalSales"))


def product_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per ProductID of the orders (NULL ids form one group)."""
    return (tables.orders(spark, tables_dir).groupBy("ProductID")
            .agg(F.sum("Sales").cast("long").alias("TotalSales")))


def customer_last_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent order date per CustomerID."""
    return tables.orders(spark, tables_dir).groupBy("CustomerID").agg(F.max("OrderDate").alias("LastOrderDate"))


def customer_big_order_counts(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Orders with sales strictly above ``threshold`` per customer (0 if none)."""
    return (tables.orders(spark, tables_dir).groupBy("CustomerID")
            .agg(F.count_if(F.col("Sales") > threshold).cast("long").alias("OrderCount")))


def orders_product_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its product's total sales."""
    o = tables.orders(spark, tables_dir).select("OrderID", "OrderDate", "ProductID", "Sales")
    out = joins.attach_group_aggregates(o, ["ProductID"], [F.sum("Sales").cast("long").alias("TotalSalesByProduct")])
    return out.select("OrderID", "OrderDate", "ProductID", "TotalSalesByProduct")


def orders_product_status_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the total sales of its (product, status) combination."""
    o = tables.orders(spark, tables_dir).select("OrderID", "OrderDate", "ProductID", "OrderStatus", "Sales")
    out = joins.attach_group_aggregates(o, ["ProductID", "OrderStatus"],
                                        [F.sum("Sales").cast("long").alias("TotalSalesByProductAndStatus")])
    return out.select("OrderID", "OrderDate", "ProductID", "OrderStatus", "TotalSalesByProductAndStatus")


def _grand_total(o: DataFrame):
    # A scalar subquery: computed once by its own small job, then a constant.
    return o.select(F.sum("Sales").cast("long")).scalar()


def orders_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the total sales of all orders."""
    o = tables.orders(spark, tables_dir)
    return o.select("OrderID", "OrderDate", "ProductID", _grand_total(o).alias("TotalSales"))


def orders_grand_and_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the overall total and its product's total."""
    o = tables.orders(spark, tables_dir)
    slim = o.select("OrderID", "OrderDate", "ProductID", "Sales")
    out = joins.attach_group_aggregates(slim, ["ProductID"],
                                        [F.sum("Sales").cast("long").alias("TotalSalesByProduct")])
    return out.select("OrderID", "OrderDate", "ProductID", _grand_total(o).alias("TotalSales"),
                      "TotalSalesByProduct")


def product_sales_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its product's highest and lowest sales and the distance
    from the lowest.  A NULL sale counts as the lowest value, so LowestSales is
    NULL for a product that has one."""
    o = tables.orders(spark, tables_dir).select("OrderID", "ProductID", "Sales")
    aggs = [
        F.max("Sales").alias("HighestSales"),
        F.when(F.count(F.lit(1)) == F.count("Sales"), F.min("Sales")).alias("LowestSales"),
    ]
    out = joins.attach_group_aggregates(o, ["ProductID"], aggs)
    return out.select("OrderID", "ProductID", "Sales", "HighestSales", "LowestSales",
                      (F.col("Sales") - F.col("LowestSales")).alias("Diff"))


# ---------------------------------------------------------------------------
# ranks and buckets over all orders

def order_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders ranked by sales, highest first, with gaps after ties (NULL last)."""
    o = tables.orders(spark, tables_dir).select("OrderID", "OrderDate", "Sales")
    return ranking.value_ranks(o, "Sales", descending=True, rank="RankSales")


def order_sales_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders ranked by sales, highest first, without gaps (NULL last)."""
    o = tables.orders(spark, tables_dir).select("OrderID", "ProductID", "Sales")
    return ranking.value_ranks(o, "Sales", descending=True, dense_rank="SalesRank")


def top_sale_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-sales order of each product (ties: smallest OrderID)."""
    o = tables.orders(spark, tables_dir)
    # Hashing down to one order per product and sale leaves few rows for the ordered pick.
    o = o.groupBy("ProductID", "Sales").agg(F.min("OrderID").alias("OrderID"))
    best = ranking.first_per_group(o, ["ProductID"], sort_keys("Sales desc nulls last", "OrderID"),
                                   ["OrderID", "ProductID", "Sales"])
    return best.withColumn("RankByProduct", F.lit(1))


def _tiles(df: DataFrame, order: list[str], tiles: int, out: str) -> DataFrame:
    numbered, n = ordering.with_row_number(df, sort_keys(*order), "__rn")
    return numbered.withColumn(out, ordering.ntile_of(F.col("__rn"), n, tiles)).drop("__rn")


def order_sales_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two equal buckets by sales, highest first (ties by OrderID)."""
    o = tables.orders(spark, tables_dir).select("OrderID", "Sales")
    return _tiles(o, ["Sales desc nulls last", "OrderID"], 2, "Buckets")


def order_id_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two equal buckets by OrderID, highest first, with every order column."""
    o = tables.orders(spark, tables_dir)
    out = _tiles(o, ["OrderID desc"], 2, "Buckets")
    return out.select("Buckets", *tables.ORDER_COLUMNS)


# Labels of the three sales segments, in bucket order.
SEGMENT_LABELS = ["High", "Medium", "Low"]


def order_sales_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three equal buckets by sales labelled High, Medium and Low."""
    o = tables.orders(spark, tables_dir).select("OrderID", "Sales")
    out = _tiles(o, ["Sales desc nulls last", "OrderID"], 3, "Buckets")
    label = F.element_at(F.array(*[F.lit(s) for s in SEGMENT_LABELS]), F.col("Buckets"))
    return out.withColumn("SalesSegmentation", label)


# ---------------------------------------------------------------------------
# neighbours

def next_sales_by_ship_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the next order's sales in ship-month order (NULL ship
    dates first, ties by OrderID).  0 past the last order; a NULL next sale
    stays NULL."""
    o = (tables.orders(spark, tables_dir).select("OrderID", "ShipDate", "Sales")
         .withColumn("__month", month_number("ShipDate")))
    out = ordering.with_neighbours(o, sort_keys("__month", "OrderID"), {"Sales": "__next"},
                                   direction="next", exists="__has_next")
    return out.select("OrderID", "ShipDate", "Sales",
                      F.when(F.col("__has_next"), F.col("__next")).otherwise(F.lit(0)).alias("NextSales"))


def days_since_previous_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each order and the one before it (by date, then OrderID).

    The previous row of an order is the order with the next-lower OrderID on
    the same date if there is one (0 days), else the last order of the
    previous date that has orders.  So only a per-date table (first OrderID,
    previous date) is needed; it is joined back by date without sorting the
    orders.
    """
    o = tables.orders(spark, tables_dir).select("OrderID", "OrderDate")
    per_day = o.groupBy("OrderDate").agg(F.min("OrderID").alias("__first_id"))
    # One row per calendar day with orders: small enough for an ordered window.
    per_day = per_day.withColumn("__prev_day", F.lag("OrderDate").over(Window.orderBy("OrderDate")))
    out = joins.attach(o, per_day, ["OrderDate"], how="inner", materialize=True)
    prev = F.when(F.col("OrderID") == F.col("__first_id"), F.col("__prev_day")).otherwise(F.col("OrderDate"))
    return out.select("OrderID", "OrderDate", prev.alias("PrevOrder"),
                      day_diff(prev, "OrderDate").alias("DaysBetweenOrders"))


# ---------------------------------------------------------------------------
# shipping durations

def _ship_month_durations(o: DataFrame) -> DataFrame:
    days = day_diff("OrderDate", "ShipDate")
    return (o.groupBy(month_number("ShipDate").alias("ShipMonth"))
            .agg(int_div(F.sum(days), F.count(days)).alias("ShippingDuration")))


def ship_duration_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shipping days (truncated) per ship month number; NULL ship dates
    form their own group."""
    return _ship_month_durations(tables.orders(spark, tables_dir))


def order_ship_duration_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the mean shipping days of its ship month number."""
    o = tables.orders(spark, tables_dir).select("OrderID", "OrderDate", "ShipDate")
    per_month = _ship_month_durations(o)  # at most 13 rows
    keyed = o.withColumn("ShipMonth", month_number("ShipDate"))
    out = joins.attach(keyed, per_month, ["ShipMonth"], how="left", known_rows=13)
    return out.select("OrderID", "OrderDate", "ShipDate", "ShippingDuration")


def month_over_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per ship month number against the previous month present."""
    o = tables.orders(spark, tables_dir)
    months = o.groupBy(month_number("ShipDate").alias("OrderMonth")).agg(
        F.sum("Sales").cast("long").alias("CurrentMonthSales"))
    # At most 13 rows (12 months and NULL): an ordered window is fine here.
    prev = F.lag("CurrentMonthSales").over(Window.orderBy(F.col("OrderMonth").asc_nulls_first()))
    months = months.withColumn("PrevMonthSales", prev)
    return months.select("OrderMonth", "CurrentMonthSales", "PrevMonthSales",
                         (F.col("CurrentMonthSales") - F.col("PrevMonthSales")).alias("MoM_Change"),
                         percent_change("CurrentMonthSales", "PrevMonthSales").alias("MoM_Perc"))


# ---------------------------------------------------------------------------
# calendar months

def monthly_totals(o: DataFrame) -> DataFrame:
    """Per first day of the OrderDate month: sales, order count and quantity."""
    return o.groupBy(month_start("OrderDate").alias("OrderMonth")).agg(
        F.sum("Sales").cast("long").alias("TotalSales"),
        F.count("OrderID").cast("long").alias("TotalOrders"),
        F.sum("Quantity").cast("long").alias("TotalQuantities"),
    )


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, order count and quantity per calendar month of order date."""
    return monthly_totals(tables.orders(spark, tables_dir))


def order_status_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales per calendar month and OrderStatus (NULL is a status of
    its own), with the status's share of the month's orders in percent."""
    o = tables.orders(spark, tables_dir)
    per = o.groupBy(month_start("OrderDate").alias("OrderMonth"), "OrderStatus").agg(
        F.count(F.lit(1)).cast("long").alias("Orders"), F.sum("Sales").cast("long").alias("TotalSales"))
    # One row per (month, status): the month total is a window over the small aggregate.
    month_orders = F.sum("Orders").over(Window.partitionBy("OrderMonth"))
    return per.withColumn("OrderShare", F.round(F.col("Orders") * 100.0 / month_orders, 1))


def monthly_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with the running total from the first month."""
    months = monthly_totals(tables.orders(spark, tables_dir)).select("OrderMonth", "TotalSales")
    # One row per month: the ordered window runs over the small aggregate.
    upto = Window.orderBy("OrderMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("RunningTotal", F.sum("TotalSales").over(upto).cast("long"))


def year_over_year_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales against the same month one year earlier."""
    months = monthly_totals(tables.orders(spark, tables_dir)).select("OrderMonth", "TotalSales")
    earlier = months.select(F.add_months("OrderMonth", 12).alias("__month"),
                            F.col("TotalSales").alias("PrevYearSales"))
    out = months.join(earlier, months["OrderMonth"] == earlier["__month"], "left")
    return out.select("OrderMonth", "TotalSales", "PrevYearSales",
                      percent_change("TotalSales", "PrevYearSales").alias("YoY_Perc"))
