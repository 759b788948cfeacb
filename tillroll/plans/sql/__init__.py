"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file beside this module is a query over the tables,
registered as views under their table names.  Tests run it in DuckDB and
compare the rows with the Spark report.  ``{order_details_view}`` in a query
stands for the query of that report.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every report that has a reference query."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    details = "{order_details_view}"
    return {name: text.replace(details, f"\n{out['order_details_view']}") for name, text in sorted(out.items())}
