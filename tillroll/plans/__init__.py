"""The named reports.  Each is a function of ``(spark, tables_dir)`` that reads
the tables it needs from ``tables_dir`` and returns a DataFrame."""
