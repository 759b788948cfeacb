"""Plan checks: reports run inside the JVM (no Python evaluation) and read
only the columns they need."""

from __future__ import annotations

import pytest

from tillroll.__main__ import available_reports, main
from tillroll.plans import details, orders, retail
from tillroll.sources import catalog


def reports():
    return [(name, fn) for name, fn in available_reports().items() if fn.__module__.startswith("tillroll.plans.")]


@pytest.mark.parametrize("name,fn", reports(), ids=[n for n, _ in reports()])
def test_no_python_evaluation(spark, sf0001, name, fn, capsys):
    catalog.drop_if_exists(spark, details.MONTHLY_ORDERS_SNAPSHOT, "table")  # a first build needs the name free
    fn(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf0001, capsys):
    orders.product_sales_totals(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<ProductID:bigint,Sales:int>" in plan


def test_command_line_runs_a_report(spark, sf0001, tmp_path, capsys):
    assert "customer_summary" in available_reports()
    assert main(["total_sales", sf0001, "--show", "1"]) == 0
    assert "TotalSales" in capsys.readouterr().out
    out = str(tmp_path / "summary")
    assert main(["monthly_summary", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["product_sales_totals", sf0001, "--explain"]) == 0
    assert "HashAggregate" in capsys.readouterr().out


def test_shape_reads_the_raw_rows_once(spark, sf0001, capsys):
    retail.retail_shape(spark, sf0001).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
