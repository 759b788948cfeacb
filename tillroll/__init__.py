"""tillroll: sales analytics and retail data cleaning as Spark DataFrame jobs.

The package turns two kinds of everyday analyst work into distributed jobs:

* reports over an order system's tables (orders, archived order versions,
  customers, employees, products): totals, rankings, running totals,
  month-over-month change, order gaps, reporting hierarchies, published
  views and snapshot tables;
* cleaning of a raw, all-text retail transaction export: missing-value
  detection, de-duplication, typed casts, profiling, summary statistics and
  chart-ready aggregates, with CSV export.

Layout:

* ``sources``   - reading tables and CSV, writing CSV, catalog views/tables,
                  keyed upserts into stored tables;
* ``functions`` - Column-level helpers (names, dates, percentages, parsing);
* ``operators`` - DataFrame-level building blocks (distributed global
                  ordering, ranks, versions, hierarchy, cleaning, profiling);
* ``plans``     - the named reports, each a function of (spark, tables_dir);
* ``streaming`` - Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
