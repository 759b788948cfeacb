"""Employee reports: ages, managers, hierarchy levels, team sales and pay
comparisons between groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import full_name, year_diff
from tillroll.operators import hierarchy, joins, ranking, relations
from tillroll.sources import tables

EMPLOYEE_COLUMNS = [f.name for f in tables.EMPLOYEES_SCHEMA.fields]

# Date the age report is computed for in reproducible runs.
AGE_REPORT_DATE = dt.date(2025, 1, 1)


def employee_ages(spark: SparkSession, tables_dir: str, as_of: dt.date | None = AGE_REPORT_DATE) -> DataFrame:
    """Every employee with the calendar years crossed since birth on ``as_of``
    (today when None)."""
    e = tables.employees(spark, tables_dir)
    return e.select(*EMPLOYEE_COLUMNS, year_diff("BirthDate", as_of).alias("EmployeeAge"))


def employee_direct_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paired with their existing direct manager's names."""
    e = tables.employees(spark, tables_dir)
    m = e.select(F.col("EmployeeID").alias("__mid"), F.col("FirstName").alias("ManagerFirstName"),
                 F.col("LastName").alias("ManagerLastName"))
    return (e.join(joins.bounded_broadcast(m), e["ManagerID"] == m["__mid"], "inner")
            .select("EmployeeID", "FirstName", "ManagerID", "ManagerFirstName", "ManagerLastName"))


def employee_hierarchy_levels(spark: SparkSession, tables_dir: str,
                              max_level: int = hierarchy.MAX_LEVEL) -> DataFrame:
    """Level of every employee reachable from a top manager (top is 1)."""
    e = tables.employees(spark, tables_dir)
    lv = hierarchy.levels(spark, e, "EmployeeID", "ManagerID", carry=["FirstName"], max_level=max_level)
    return lv.select("EmployeeID", "FirstName", "ManagerID", F.col("Level").cast("int").alias("Level"))


def employee_unreachable(spark: SparkSession, tables_dir: str, max_level: int = hierarchy.MAX_LEVEL) -> DataFrame:
    """Employees no top manager reaches (missing manager or a cycle above)."""
    e = tables.employees(spark, tables_dir).select("EmployeeID", "ManagerID")
    return hierarchy.unreachable(spark, e, "EmployeeID", "ManagerID", max_level=max_level)


def manager_subtree_sales(spark: SparkSession, tables_dir: str, max_level: int = hierarchy.MAX_LEVEL) -> DataFrame:
    """Own sales and whole-team sales of every reachable employee."""
    e = tables.employees(spark, tables_dir).select("EmployeeID", "ManagerID")
    own = (tables.orders(spark, tables_dir).groupBy(F.col("SalesPersonID").alias("EmployeeID"))
           .agg(F.sum("Sales").alias("OwnSales")))
    out = hierarchy.subtree_totals(spark, e, "EmployeeID", "ManagerID", own, "OwnSales", max_level=max_level)
    return out.select("EmployeeID", "Level", F.col("OwnSales").cast("long").alias("OwnSales"),
                      F.col("__team").alias("TeamSales"))


def _gender(e: DataFrame, value: str) -> DataFrame:
    return e.where(F.col("Gender") == value)


def female_paid_above_any_male(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female employees paid more than at least one male employee
    (``Salary > ANY (male salaries)``)."""
    e = tables.employees(spark, tables_dir)
    return relations.greater_than_any(_gender(e, "F"), "Salary", _gender(e, "M"), "Salary").select(*EMPLOYEE_COLUMNS)


def female_paid_above_all_male(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female employees paid more than every male employee
    (``Salary > ALL (male salaries)``)."""
    e = tables.employees(spark, tables_dir)
    return relations.greater_than_all(_gender(e, "F"), "Salary", _gender(e, "M"), "Salary").select(*EMPLOYEE_COLUMNS)


def salesperson_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's orders and sales, ranked within the department."""
    e = tables.employees(spark, tables_dir)
    per = (tables.orders(spark, tables_dir).groupBy(F.col("SalesPersonID").alias("__sid"))
           .agg(F.count(F.lit(1)).alias("__orders"), F.sum("Sales").cast("long").alias("TotalSales")))
    out = e.join(per, e["EmployeeID"] == per["__sid"], "left").select(
        "EmployeeID", full_name("FirstName", "LastName").alias("SalesName"), "Department",
        F.coalesce(F.col("__orders"), F.lit(0)).cast("long").alias("TotalOrders"), "TotalSales")
    # Ranks within a department come from (department, total) counts, so a
    # department holding most employees is not ranked in a single task.
    return ranking.value_ranks(out, "TotalSales", descending=True, group=["Department"], rank="DeptRank")
