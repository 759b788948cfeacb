"""Reading and writing data: Parquet tables, CSV files, catalog views and tables."""
