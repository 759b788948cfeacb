"""Reading tables as streams of appended files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources import tables


def file_stream(spark: SparkSession, path: str, schema: T.StructType, *,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or a single file).

    New files appearing later are picked up in arrival order.  A single file
    is read through its folder with a file-name filter, since a stream source
    lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path.rstrip("/")))
    if is_single_file:
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``tables_dir`` with its declared schema."""
    return file_stream(spark, tables.table_path(tables_dir, name), tables.SCHEMAS[name],
                       max_files_per_trigger=max_files_per_trigger)
