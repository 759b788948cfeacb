"""Product and category reports, including the approximate (sketch) reports."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions import int_div, month_start
from tillroll.operators import itemsets, joins, ranking
from tillroll.operators.ordering import sort_keys
from tillroll.sources import tables

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++):
# 0.015 gives 2^13 registers, a standard error of about 1.2%, so a 5% error is
# over four standard errors away, while the sketch stays small.
DISTINCT_RSD = 0.015
# Accuracy of percentile_approx: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _orders_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their product's Category (NULL for unknown products)."""
    o = tables.orders(spark, tables_dir)
    p = tables.products(spark, tables_dir).select(F.col("ProductID").alias("__pid"), "Category")
    p = joins.bounded_broadcast(p)
    return o.join(p, o["ProductID"] == p["__pid"], "left").drop("__pid")


def top_price_fraction_products(spark: SparkSession, tables_dir: str, fraction: float = 0.4) -> DataFrame:
    """Products whose price is among the highest ``fraction`` of prices; ties
    are all in or all out (CUME_DIST by price, NULL lowest)."""
    p = tables.products(spark, tables_dir).select("Product", "Price")
    ranked = ranking.value_ranks(p, "Price", descending=True, cume_dist="DistRank")
    return ranked.where(F.col("DistRank") <= fraction).select("Product", "Price", "DistRank")


def products_above_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced above the (truncated integer) mean price."""
    p = tables.products(spark, tables_dir)
    avg_price = p.select(int_div(F.sum("Price"), F.count("Price"))).scalar()
    return (p.select("ProductID", "Price", avg_price.alias("AvgPrice"))
            .where(F.col("Price") > F.col("AvgPrice")))


def top_product_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling product of each category (ties: smallest ProductID)."""
    o = tables.orders(spark, tables_dir)
    per_product = o.groupBy("ProductID").agg(F.sum("Sales").cast("long").alias("TotalSales"))
    p = tables.products(spark, tables_dir).select(F.col("ProductID").alias("__pid"), "Product", "Category")
    p = joins.bounded_broadcast(p)
    named = per_product.join(p, per_product["ProductID"] == p["__pid"], "left").drop("__pid")
    best = ranking.first_per_group(named, ["Category"],
                                   sort_keys("TotalSales desc nulls last", "ProductID asc nulls first"),
                                   ["Category", "ProductID", "Product", "TotalSales"])
    return best


def category_monthly_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per category with each category's running total."""
    o = _orders_with_category(spark, tables_dir)
    months = o.groupBy("Category", month_start("OrderDate").alias("OrderMonth")).agg(
        F.sum("Sales").cast("long").alias("TotalSales"))
    # One row per (category, month): the window runs over the small aggregate.
    upto = (Window.partitionBy("Category").orderBy("OrderMonth")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("RunningTotal", F.sum("TotalSales").over(upto).cast("long"))


def approx_distinct_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++ sketch)."""
    o = tables.orders(spark, tables_dir)
    return o.groupBy(month_start("OrderDate").alias("OrderMonth")).agg(
        F.approx_count_distinct("CustomerID", rsd=DISTINCT_RSD).cast("long").alias("Customers"))


def approx_sales_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate sales quartiles and exact order counts per category."""
    o = _orders_with_category(spark, tables_dir)
    q = F.percentile_approx("Sales", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = o.groupBy("Category").agg(F.count(F.lit(1)).cast("long").alias("Orders"), q.alias("__q"))
    return per.select("Category", "Orders", *[F.col("__q").getItem(i).cast("int").alias(name)
                                              for i, name in enumerate(["Q25", "Q50", "Q75"])])


def approx_frequent_products(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Products in at least ``support`` of all orders, with their order counts.

    One pass with map-side combining: each task keeps one counter per product
    it sees and only those counters are shuffled.  The counts are exact, which
    is within any error an approximate heavy-hitter sketch would be allowed.
    """
    o = tables.orders(spark, tables_dir)
    per = session.materialize(o.groupBy("ProductID").agg(F.count(F.lit(1)).cast("long").alias("Orders")))
    n = per.select(F.sum("Orders")).scalar()
    # Exact decimal arithmetic: a count exactly at the threshold must qualify.
    threshold = n.cast("decimal(38,0)") * F.lit(decimal.Decimal(str(support)))
    return per.where(F.col("ProductID").isNotNull() & (F.col("Orders").cast("decimal(38,0)") >= threshold))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Sales expected per product category in the ``months`` after the last one with orders.

    Each category's monthly sales, from its first month on and with months
    without orders as 0, are continued along their straight-line trend; a
    forecast is never negative.
    """
    sales = session.materialize(_orders_with_category(spark, tables_dir).groupBy(
        "Category", month_start("OrderDate").alias("Month")).agg(F.sum("Sales").alias("Sales")))
    last = sales.select(F.max("Month")).scalar()
    every = sales.groupBy("Category").agg(F.min("Month").alias("First")).select(
        "Category", F.explode(F.sequence("First", last, F.expr("INTERVAL 1 MONTH"))).alias("Month"),
        F.lit(0).cast("long").alias("Sales"))
    history = sales.unionByName(every).groupBy("Category", "Month").agg(
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("double").alias("Sales"))
    number = lambda month: (F.year(month) * 12 + F.month(month)).cast("double")
    trend = history.groupBy("Category").agg(
        F.regr_slope("Sales", number("Month")).alias("Slope"), F.avg("Sales").alias("Mean"),
        F.avg(number("Month")).alias("Middle"), F.max("Month").alias("Last"))
    ahead = F.explode(F.sequence(F.add_months("Last", 1), F.add_months("Last", months), F.expr("INTERVAL 1 MONTH")))
    forecast = F.col("Mean") + F.coalesce("Slope", F.lit(0.0)) * (number("Month") - F.col("Middle"))
    return trend.select("*", ahead.alias("Month")).select(
        "Category", "Month", F.greatest(forecast, F.lit(0.0)).alias("ForecastSales"))


def products_bought_together(spark: SparkSession, tables_dir: str, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` ordering customers have both bought."""
    o = tables.orders(spark, tables_dir).where("CustomerID IS NOT NULL AND ProductID IS NOT NULL")
    bought = session.materialize(o.select("CustomerID", "ProductID").distinct())
    buyers = bought.select("CustomerID").distinct().count()
    pairs = itemsets.frequent_pairs(bought, "CustomerID", "ProductID", max(1, -(-buyers // one_in)))
    both_ways = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("ProductID"), F.col("b").alias("OtherProductID"), F.col("together").alias("Customers")),
        F.struct(F.col("b").alias("ProductID"), F.col("a").alias("OtherProductID"), F.col("together").alias("Customers")))))
    each = session.materialize(bought.groupBy("ProductID").agg(F.count(F.lit(1)).alias("Buyers")))
    other = each.select(F.col("ProductID").alias("OtherProductID"), F.col("Buyers").alias("OtherBuyers"))
    both, n = F.col("Customers").cast("double"), F.lit(float(buyers))
    return both_ways.join(joins.bounded_broadcast(each), "ProductID").join(joins.bounded_broadcast(other), "OtherProductID").select(
        "ProductID", "OtherProductID", "Customers", (both / n).alias("Support"), (both / F.col("Buyers")).alias("Confidence"),
        (both * n / (F.col("Buyers").cast("double") * F.col("OtherBuyers"))).alias("Lift"))


def category_unusual_sales_days(spark: SparkSession, tables_dir: str, days: int = 28, spreads: float = 5.0) -> DataFrame:
    """Days on which a category's sales lie more than ``spreads`` spreads off those of the ``days`` before.

    The typical value is the median of those days and the spread the median
    distance from it, so single outliers don't hide others.  Days without orders
    count as 0.  Windows run over one row per category and calendar day.
    """
    daily = session.materialize(_orders_with_category(spark, tables_dir).groupBy(
        "Category", F.col("OrderDate").alias("SalesDate")).agg(F.coalesce(F.sum("Sales"), F.lit(0)).alias("DailySales")))
    every = daily.groupBy("Category").agg(F.explode(F.sequence(F.min("SalesDate"), F.max("SalesDate"))).alias("SalesDate"))
    filled = daily.unionByName(every.withColumn("DailySales", F.lit(0).cast("long"))).groupBy("Category", "SalesDate").agg(
        F.sum("DailySales").alias("DailySales"))
    before = Window.partitionBy("Category").orderBy("SalesDate").rowsBetween(-days, -1)

    def median(values):
        middle = lambda ordered: (F.get(ordered, F.lit((days - 1) // 2)) + F.get(ordered, F.lit(days // 2))) / 2
        return F.transform(F.array(F.array_sort(values)), middle)[0]

    # Lambdas name the median, so that it is not computed again for every day compared with it.
    typical_and_spread = F.transform(F.array(median(F.col("Before"))), lambda typical: F.struct(
        typical.alias("TypicalSales"), median(F.transform("Before", lambda x: F.abs(x - typical))).alias("Spread")))[0]
    judged = filled.withColumn("Before", F.collect_list("DailySales").over(before)).where(F.size("Before") == days)
    judged = judged.select("Category", "SalesDate", "DailySales", F.inline(F.array(typical_and_spread)))
    unusual = F.abs(F.col("DailySales") - F.col("TypicalSales")) > spreads * F.col("Spread")
    return judged.where(unusual).select("Category", "SalesDate", "DailySales", "TypicalSales", "Spread")
