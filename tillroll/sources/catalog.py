"""Catalog objects: views that store a query, and snapshot tables that store rows.

* A *view* keeps its SQL text; every read plans the query again, so it shows
  the data as it is at read time.  The text names the files it reads, so a view
  can be stored in the catalog for other sessions.
* A *snapshot* is a table holding a result as of its last build.  It is an
  external table at a location under the shared folder; rebuilding drops the
  catalog entry and writes a new location, so readers of the old files are
  never cut off mid-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import tables


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def files_of(tables_dir: str, name: str) -> str:
    """SQL that names a table's files, or the table in its database, for use in a view's text.

    A view written this way keeps reading its own folder, whatever else is
    published, and lists the files again on every read.
    """
    if tables_dir.startswith(tables.CATALOG):
        return _quote(f"{tables_dir.removeprefix(tables.CATALOG)}.{name}")
    path = tables.table_path(tables_dir, name).replace("`", "``")
    return f"parquet.`{path}`"


def publish_view(spark: SparkSession, name: str, query: str, stored: bool = False) -> DataFrame:
    """Create the view ``name`` for ``query``, replacing an earlier definition.

    A ``stored`` view is kept in the catalog, where other sessions find it;
    otherwise it belongs to this session.
    """
    kind = "VIEW" if stored else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {_quote(name)} AS {query}")
    return spark.table(name)


def drop_if_exists(spark: SparkSession, name: str, kind: str = "view") -> None:
    """Drop a view or table only if it exists."""
    if kind == "view":
        spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
    elif kind == "table":
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    else:
        raise ValueError(f"unknown kind {kind!r}")


def create_table_as(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Store ``df`` as table ``name`` at ``location``; fails if the name is taken."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"table or view {name!r} already exists")
    df.write.mode("errorifexists").option("path", location).saveAsTable(name)
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Rebuild table ``name`` from ``df``: drop it if it exists, then store anew."""
    drop_if_exists(spark, name, "table")
    return create_table_as(spark, name, df, location)
