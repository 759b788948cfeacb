"""A stored table with one row per key, brought up to date load by load.

Each load combines the last stored rows with the new ones in one aggregation
that keeps the newest version of every key, and is written as a plain Parquet
folder of its own (``load=<number>``).  Readers take the last one.  Writing a
load again starts from the one before it, so a job repeated after a failure ends
in the same table.  Earlier loads stay until the table's owner removes them.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.versions import latest_versions, merge_latest

LOAD = "load"


def last_load(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the last stored load (before ``before``, if given), or None."""
    try:
        loads = spark.read.schema(f"{LOAD} long").option("basePath", root).parquet(posixpath.join(root, f"{LOAD}=*"))
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    earlier = loads if before is None else loads.where(F.col(LOAD) < before)
    return earlier.agg(F.max(LOAD)).first()[0]


def read_table(spark: SparkSession, root: str, schema: T.StructType, load: int | None = None) -> DataFrame | None:
    """The rows of the last load (or of ``load``), or None if nothing is stored."""
    load = last_load(spark, root) if load is None else load
    return None if load is None else spark.read.schema(schema).parquet(posixpath.join(root, f"{LOAD}={load}"))


def upsert_latest(spark: SparkSession, root: str, updates: DataFrame, key: str, version_col: str,
                  load: int | None = None) -> None:
    """Store the next load: ``updates`` added to the last one, newest ``version_col`` per ``key``.

    A stored row is replaced only by a strictly newer one.  ``load`` numbers the
    load (the one after the last, unless given); loads must be given in order.
    """
    last = last_load(spark, root, before=load)
    load = (0 if last is None else last + 1) if load is None else load
    if last is None:
        merged = latest_versions(updates, key, version_col)
    else:
        merged = merge_latest(read_table(spark, root, updates.schema, last), updates, key, version_col)
    merged.write.mode("overwrite").parquet(posixpath.join(root, f"{LOAD}={load}"))
