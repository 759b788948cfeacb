"""Customer reports: sales ranks, summaries, loyalty, order gaps and segments.

Per-customer figures are grouped aggregates (partial aggregation keeps the
busiest customer as cheap as any other).  Ranks over customers use value
ranks; orderings within a customer use distributed neighbours, so a customer
with a large share of all orders is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions import bands, coalesce_default, day_diff, full_name, int_div, month_start
from tillroll.operators import activity, ordering, ranking, relations, similar
from tillroll.operators.ordering import sort_keys
from tillroll.sources import tables

# Segment thresholds on total sales: above HIGH is High, above MEDIUM Medium.
SEGMENT_HIGH = 100
SEGMENT_MEDIUM = 80


def customer_totals(o: DataFrame) -> DataFrame:
    """One row per CustomerID of the orders (NULL and unknown ids included)."""
    return o.groupBy("CustomerID").agg(
        F.sum("Sales").cast("long").alias("TotalSales"),
        F.max("OrderDate").alias("LastOrderDate"),
        F.count(F.lit(1)).cast("long").alias("TotalOrders"),
    )


def customer_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked by total sales, highest first (NULL totals last)."""
    per = tables.orders(spark, tables_dir).groupBy("CustomerID").agg(
        F.sum("Sales").cast("long").alias("CustomerSales"))
    # Stored once: the rank is computed from it and joined back onto it.
    per = session.materialize(per)
    return ranking.value_ranks(per, "CustomerSales", descending=True, rank="CustomerRank")


def segment(total: str, high: int = SEGMENT_HIGH, medium: int = SEGMENT_MEDIUM):
    """'High' above ``high``, 'Medium' above ``medium``, else (NULL too) 'Low'."""
    return bands(total, [(high, "High"), (medium, "Medium")], "Low")


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with total sales, last order date, sales rank and segment.

    Ranks are taken over all customer groups of the orders before joining, so
    orders of unknown customers still take up ranks; customers without orders
    get NULL figures.
    """
    o = tables.orders(spark, tables_dir)
    per = session.materialize(customer_totals(o).select("CustomerID", "TotalSales", "LastOrderDate"))
    ranked = ranking.value_ranks(per, "TotalSales", descending=True, rank="CustomerRank")
    ranked = ranked.withColumn("CustomerSegments", segment("TotalSales"))
    c = tables.customers(spark, tables_dir).select("CustomerID", "FirstName", "LastName")
    out = c.join(ranked, "CustomerID", "left")
    return out.select("CustomerID", "FirstName", "LastName", "TotalSales", "LastOrderDate",
                      "CustomerRank", "CustomerSegments")


def lowest_two_customers(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` customers with the lowest total sales (NULL totals lowest,
    ties by CustomerID with NULL first)."""
    per = tables.orders(spark, tables_dir).groupBy("CustomerID").agg(
        F.sum("Sales").cast("long").alias("TotalSales"))
    order = [F.col("TotalSales").asc_nulls_first(), F.col("CustomerID").asc_nulls_first()]
    lowest = per.orderBy(*order).limit(k)  # a distributed top-k
    # At most k rows remain, so numbering them in one window is trivial.
    return lowest.select("CustomerID", "TotalSales",
                         F.row_number().over(Window.orderBy(*order)).alias("RankByCustomer"))


def customer_loyalty_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked by the mean days between consecutive orders.

    The gaps between consecutive order dates of a customer add up to its last
    date minus its first, so the mean gap is ``(max - min) div (orders - 1)``:
    one grouped aggregate, no per-customer sort.  One-order customers have a
    NULL mean and rank last together.
    """
    o = tables.orders(spark, tables_dir)
    per = o.groupBy("CustomerID").agg(
        int_div(day_diff(F.min("OrderDate"), F.max("OrderDate")), F.count(F.lit(1)) - 1).alias("AvgDays"))
    per = session.materialize(per)
    return ranking.value_ranks(per, "AvgDays", descending=False, nulls_first=False, rank="CustomerRank")


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the same customer's next order date and the days until it."""
    o = tables.orders(spark, tables_dir).select("OrderID", "CustomerID", "OrderDate")
    out = ordering.with_neighbours(o, sort_keys("CustomerID", "OrderDate", "OrderID"),
                                   {"OrderDate": "NextOrder"}, direction="next", group=["CustomerID"])
    return out.select("OrderID", "CustomerID", "OrderDate", "NextOrder",
                      day_diff("OrderDate", "NextOrder").alias("DaysUntilNextOrder"))


def customer_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirds of all customers by recency, order count and total sales."""
    out = customer_totals(tables.orders(spark, tables_dir))
    for column, order in (("RecencyTile", "LastOrderDate desc"), ("FrequencyTile", "TotalOrders desc"),
                          ("MonetaryTile", "TotalSales desc nulls last")):
        # Each step reads the previous one's stored result, so the orders are
        # aggregated once and no window is recomputed.
        numbered, n = ordering.with_row_number(out, sort_keys(order, "CustomerID asc nulls first"), "__rn",
                                               materialize=True)
        out = numbered.withColumn(column, ordering.ntile_of(F.col("__rn"), n, 3)).drop("__rn")
    return out.select("CustomerID", "LastOrderDate", "TotalOrders", "TotalSales",
                      "RecencyTile", "FrequencyTile", "MonetaryTile")


def customer_full_name_score(spark: SparkSession, tables_dir: str, bonus: int = 10) -> DataFrame:
    """Each customer's full name and score plus a bonus (NULL score reads 0)."""
    c = tables.customers(spark, tables_dir)
    return c.select("CustomerID", full_name("FirstName", "LastName").alias("FullName"),
                    (coalesce_default("Score", 0) + bonus).cast("int").alias("ScoreWithBonus"))


def orders_of_german_customers(spark: SparkSession, tables_dir: str, country: str = "Germany") -> DataFrame:
    """Orders whose customer's Country is exactly ``country``."""
    o = tables.orders(spark, tables_dir)
    c = tables.customers(spark, tables_dir).where(F.col("Country") == country)
    return relations.in_subquery(o, "CustomerID", c, "CustomerID")


def distinct_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (FirstName, LastName) pairs across customers and employees."""
    c = tables.customers(spark, tables_dir).select("FirstName", "LastName")
    e = tables.employees(spark, tables_dir).select("FirstName", "LastName")
    return c.union(e).distinct()


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month ordered again in later months.

    A customer's distinct months are gathered while the orders are combined,
    so the orders are shuffled once, as one short list of months per customer.
    """
    o = tables.orders(spark, tables_dir).where("CustomerID IS NOT NULL")
    months = o.groupBy("CustomerID").agg(F.collect_set(month_start("OrderDate")).alias("Months"))
    active = months.select(F.array_min("Months").alias("CohortMonth"), F.explode("Months").alias("Month"))
    number = (F.year("Month") - F.year("CohortMonth")) * 12 + F.month("Month") - F.month("CohortMonth")
    per_month = active.groupBy("CohortMonth", number.cast("int").alias("MonthNumber")).agg(
        F.count(F.lit(1)).alias("ActiveCustomers"))
    # Everyone is active in month 0; the window runs over one row per cohort and month.
    size = F.max(F.when(F.col("MonthNumber") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return per_month.withColumn("CohortCustomers", size).select(
        "CohortMonth", "MonthNumber", "CohortCustomers", "ActiveCustomers",
        (F.col("ActiveCustomers") / F.col("CohortCustomers")).alias("ActiveShare"))


def customer_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose name in the same country equals, or is one edit from, that of another.

    Case, spaces and punctuation don't count.  Names are compared once however
    many customers share them.
    """
    plain = lambda c: F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")
    people = tables.customers(spark, tables_dir).select(
        "CustomerID", F.coalesce(plain("Country"), F.lit("?")).alias("Country"),
        plain("FirstName").alias("First"), plain("LastName").alias("Last"))
    people = people.where("First <> '' AND Last <> ''").select("CustomerID", "Country", F.concat("First", "Last").alias("Name"))
    names = session.materialize(people.groupBy("Country", "Name").agg(
        F.count(F.lit(1)).alias("Customers"), F.min("CustomerID").alias("FirstCustomerID")))
    near = similar.one_edit_pairs(names, "Name", ["Country"]).groupBy("a.Country", "a.Name").agg(
        F.sum("b.Customers").alias("Near"), F.min("b.FirstCustomerID").alias("NearID"))
    found = names.join(near, ["Country", "Name"], "left").select(
        "Country", "Name", (F.col("Customers") - 1 + F.coalesce("Near", F.lit(0))).alias("Matches"),
        F.least("FirstCustomerID", "NearID").alias("FirstCustomerID")).where("Matches > 0")
    return people.join(found, ["Country", "Name"]).select("CustomerID", "Matches", "FirstCustomerID")


def active_customers_by_period(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Estimated customers with an order in the 7, 30 and 365 days up to each day with orders.

    Stores one small summary per day in ``summaries`` (a new folder unless
    given) and answers every period from those alone.
    """
    summaries = summaries or session.fresh_dir(spark, "daily_customers")
    activity.daily_sketches(tables.orders(spark, tables_dir), "OrderDate", "CustomerID").write.parquet(summaries)
    found = activity.distinct_up_to_each_day(
        spark.read.parquet(summaries), {"Customers7": 7, "Customers30": 30, "Customers365": 365})
    return found.withColumnRenamed("Day", "OrderDate")
