"""Every report that has reference SQL returns the same rows as DuckDB running
that SQL, on the sf0.01 tables and on the small set with odd rows."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same_bag, duckdb_rows
from tillroll.plans import sql

MODULES = [f"plans.{m}" for m in ("orders", "customers", "products", "employees", "archive", "details", "retail", "events")] + [
    "streaming.jobs"]


def report(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tillroll.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


REFERENCE = sql.oracle_queries()


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_report_matches_reference_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    df = report(name)(spark, folder)
    got = df.collect()
    cols, rows = duckdb_rows(folder, REFERENCE[name])
    assert_same_bag(df.columns, got, cols, rows, label=f"{name}@{folder_name}")
