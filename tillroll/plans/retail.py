"""Retail transaction cleaning, profiling and chart-ready aggregates.

``retail_clean`` is the cleaning chain of :mod:`tillroll.operators.cleaning`
followed by a CSV export; the other reports read the cleaned rows (lazily,
so each report is one plan from the raw table).
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import session
from tillroll.functions import month_start, percent_change, seconds_since_epoch
from tillroll.operators import cleaning, profiling, statistics
from tillroll.sources import csv, tables

CLEAN_SCHEMA = T.StructType([
    T.StructField("Transaction_ID", T.LongType()),
    T.StructField("Customer_ID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Zipcode", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Age", T.LongType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Customer_Segment", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Total_Purchases", T.LongType()),
    T.StructField("Unit_Price", T.DoubleType()),
    T.StructField("Sales", T.DoubleType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("Payment_Method", T.StringType()),
    T.StructField("Ratings", T.StringType()),
])

# Numeric columns summarised by the describe reports (Date as epoch seconds).
DESCRIBED = ["Transaction_ID", "Customer_ID", "Zipcode", "Age", "Total_Purchases", "Unit_Price", "Sales"]

# What a customer's record holds besides the number.
CUSTOMER_COLUMNS = ["Name", "Email", "Phone", "Address", "City", "State", "Zipcode", "Country", "Age", "Gender",
                    "Income", "Customer_Segment"]


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned retail rows (lazy; nothing is written)."""
    return cleaning.clean(tables.retail_raw(spark, tables_dir))


def retail_clean(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw rows, export them as a CSV folder (replacing earlier
    output) and return the exported rows as read back from the CSV."""
    output = output or session.fresh_dir(spark, "retail_clean_csv")
    csv.write_csv(cleaned(spark, tables_dir), output)
    return csv.read_csv(spark, output, CLEAN_SCHEMA, null_texts=[], multi_line=True)


def retail_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns raw, after dropping incomplete rows, and fully cleaned.

    One grouping of the raw rows gives all three counts: complete rows by what
    de-duplication compares, and all incomplete ones together.
    """
    raw = tables.retail_raw(spark, tables_dir)
    complete = ~cleaning.any_missing(raw)
    compared = cleaning.drop_columns(raw).columns
    marked = raw.select(complete.alias("__complete"), *[F.when(complete, F.col(c)).alias(c) for c in compared])
    groups = cleaning.comparable(marked, cleaning.WHOLE_NUMBER_COLUMNS + cleaning.AMOUNT_COLUMNS).groupBy(
        "__complete", *compared).agg(F.count(F.lit(1)).alias("n"))
    counts = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("raw"),
                        F.coalesce(F.sum(F.when(F.col("__complete"), F.col("n"))), F.lit(0)).alias("complete"),
                        F.count_if("__complete").alias("clean"))
    columns = {"raw": len(raw.columns), "complete": len(raw.columns), "clean": len(compared)}
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("Stage"), F.col(stage).alias("Rows"), F.lit(n).alias("Columns")) for stage, n in columns.items()])))


def retail_null_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each raw column, whether any value is missing."""
    return profiling.missing_flags(tables.retail_raw(spark, tables_dir))


def retail_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of each cleaned column."""
    return profiling.column_info(cleaned(spark, tables_dir))


def retail_has_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether complete rows (contact columns dropped) repeat, and how often."""
    rows = cleaning.comparable(cleaning.complete_rows(tables.retail_raw(spark, tables_dir)),
                               cleaning.WHOLE_NUMBER_COLUMNS + cleaning.AMOUNT_COLUMNS)
    return profiling.duplicate_summary(rows)


def _described(df: DataFrame) -> dict:
    values = {c: F.col(c) for c in DESCRIBED}
    values["Date"] = seconds_since_epoch("Date")
    return values


def retail_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the cleaned
    numeric columns and the date."""
    df = cleaned(spark, tables_dir)
    return statistics.describe(df, _described(df), no_std=("Date",))


def retail_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, in one pass."""
    df = cleaned(spark, tables_dir)
    return statistics.describe(df, _described(df), no_std=("Date",), approximate=True)


def retail_income_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per income level (rows, not distinct customers)."""
    return cleaned(spark, tables_dir).groupBy("Income").agg(F.count(F.lit(1)).cast("long").alias("CustomerCount"))


def retail_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country and their share of all rows in percent."""
    df = cleaned(spark, tables_dir)
    per = df.groupBy("Country").agg(F.count(F.lit(1)).cast("long").alias("CustomerCount"))
    total = df.select(F.count(F.lit(1))).scalar()
    return per.withColumn("SharePct", F.round(F.col("CustomerCount").cast("double") * 100.0 / total, 1))


def retail_monthly_sales_for_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Sales per month number of one calendar year (a date range filter)."""
    df = cleaned(spark, tables_dir)
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    in_year = (F.col("Date") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        F.col("Date") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    # At most 12 rows, returned in month order for plotting.
    return (df.where(in_year).groupBy(F.month("Date").alias("Month"))
            .agg(F.sum("Sales").alias("Sales")).orderBy("Month"))


def retail_monthly_sales_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per month number of 2023."""
    return retail_monthly_sales_for_year(spark, tables_dir, 2023)


def retail_monthly_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and rows per calendar year and month number: the monthly chart's
    data for every year at once, so years can be drawn side by side."""
    df = cleaned(spark, tables_dir)
    return df.groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month")).agg(
        F.sum("Sales").alias("Sales"), F.count(F.lit(1)).cast("long").alias("Transactions"))


def retail_segment_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male rows per customer segment (0 when absent)."""
    df = cleaned(spark, tables_dir)
    return df.groupBy("Customer_Segment").agg(
        F.count_if(F.col("Gender") == "Female").cast("long").alias("Female"),
        F.count_if(F.col("Gender") == "Male").cast("long").alias("Male"))


def retail_head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows by transaction number (then every column)."""
    df = cleaned(spark, tables_dir)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def retail_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the label columns, one row per (column, value)."""
    df = cleaned(spark, tables_dir)
    return (df.unpivot([], cleaning.LABEL_COLUMNS, "Column", "Value").distinct())


def retail_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: transactions, total sales, first and last purchase date."""
    return cleaned(spark, tables_dir).groupBy("Customer_ID").agg(
        F.count(F.lit(1)).cast("long").alias("Transactions"), F.sum("Sales").alias("TotalSales"),
        F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate"))


def retail_monthly_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per country and calendar month with change against the country's
    previous month that has rows."""
    df = cleaned(spark, tables_dir)
    months = df.groupBy("Country", month_start("Date").alias("Month")).agg(F.sum("Sales").alias("Sales"))
    # One row per (country, month): the window runs over the small aggregate.
    prev = F.lag("Sales").over(Window.partitionBy("Country").orderBy("Month"))
    months = months.withColumn("PrevMonthSales", prev)
    return months.withColumn("MoM_Perc", percent_change("Sales", "PrevMonthSales"))


def retail_dashboard_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, customers, units and sales for every combination of month,
    country, product category and customer segment, and for all their totals.

    A NULL dimension stands for all its values.  Distinct customers can't be
    added up, so rows are first combined per customer, which leaves little for
    the sixteen levels to multiply.
    """
    dimensions = ["Month", "Country", "Product_Category", "Customer_Segment"]
    per_customer = cleaned(spark, tables_dir).withColumn("Month", month_start("Date")).groupBy(
        *dimensions, "Customer_ID").agg(
        F.count(F.lit(1)).alias("Transactions"), F.sum("Total_Purchases").alias("Units"), F.sum("Sales").alias("Sales"))
    return per_customer.cube(*dimensions).agg(
        F.sum("Transactions").alias("Transactions"), F.count_distinct("Customer_ID").alias("Customers"),
        F.sum("Units").alias("Units"), F.sum("Sales").alias("Sales"))


def retail_customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer: in each column the value most of the customer's raw rows have.

    The smallest value wins a tie.  Values are counted before they are
    compared, so a customer with very many rows is combined where they lie.
    """
    numbers = [c for c in CUSTOMER_COLUMNS if c in cleaning.WHOLE_NUMBER_COLUMNS]
    values = F.array(*[cleaning.whole_number(c).cast("string") if c in numbers
                       else F.when(~cleaning.is_missing(c), F.col(c)) for c in CUSTOMER_COLUMNS])
    known = tables.retail_raw(spark, tables_dir).select(
        cleaning.whole_number("Customer_ID").alias("Customer_ID"), values.alias("values")).where("Customer_ID IS NOT NULL")
    counts = known.select("Customer_ID", F.posexplode("values").alias("at", "value")).groupBy(
        "Customer_ID", "at", "value").agg(F.count(F.lit(1)).alias("n"))

    def most_common(i: int, column: str) -> Column:
        value = F.col("value").try_cast("bigint") if column in numbers else F.col("value")
        candidate = F.struct((-F.col("n")).alias("rank"), value.alias("value"))
        return F.min(F.when((F.col("at") == i) & F.col("value").isNotNull(), candidate))["value"].alias(column)

    return counts.groupBy("Customer_ID").agg(*[most_common(i, c) for i, c in enumerate(CUSTOMER_COLUMNS)])


def retail_load_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw rows into typed columns and set aside those that can't be loaded.

    The typed rows are stored in ``loaded`` under ``root`` and the others, as
    they were, in ``quarantine``, with the names of their missing and malformed
    columns.  Returns the quarantined rows.
    """
    root = root or session.fresh_dir(spark, "retail_load")
    raw = tables.retail_raw(spark, tables_dir)

    def names(flagged) -> Column:
        return F.concat_ws(",", *[F.when(flagged(c), F.lit(c)) for c in raw.columns])

    checked = raw.select(
        "*", names(cleaning.is_missing).alias("MissingColumns"),
        names(lambda c: ~cleaning.is_missing(c) & ~cleaning.well_formed(c)).alias("InvalidColumns"))
    loadable = (F.col("MissingColumns") == "") & (F.col("InvalidColumns") == "")
    numeric = cleaning.WHOLE_NUMBER_COLUMNS + cleaning.AMOUNT_COLUMNS
    loaded = cleaning.cast_types(cleaning.comparable(checked.where(loadable).select(raw.columns), numeric))
    loaded.write.parquet(posixpath.join(root, "loaded"))
    checked.where(~loadable).write.parquet(posixpath.join(root, "quarantine"))
    return spark.read.schema(checked.schema).parquet(posixpath.join(root, "quarantine"))
