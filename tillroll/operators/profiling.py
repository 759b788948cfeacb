"""Table profiles as DataFrames: shape, missing-value flags, column info and
duplicate counts.  Each profile is a single aggregation pass (plus one
de-duplicating aggregation where distinct rows are counted)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import MISSING_TEXTS, is_missing


def missing_flags(df: DataFrame, texts: list[str] = MISSING_TEXTS) -> DataFrame:
    """One row per column: ``Column``, ``HasMissing`` (false on an empty table)."""
    flags = [F.coalesce(F.max(is_missing(c, texts)), F.lit(False)).alias(f"f{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*flags)
    pairs = [F.struct(F.lit(c).alias("Column"), F.col(f"f{i}").alias("HasMissing")) for i, c in enumerate(df.columns)]
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.Column", "p.HasMissing")


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: ``Position`` (from 0), ``Column``, ``Type``, ``NonNull``."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i).cast("int").alias("Position"), F.lit(f.name).alias("Column"),
                     F.lit(f.dataType.simpleString()).alias("Type"), F.col(f"n{i}").cast("long").alias("NonNull"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``HasDuplicates`` and ``ExtraRows`` (rows minus distinct rows).

    One pass: rows are grouped by every column (copies combine map-side), then
    the groups and their sizes are totalled.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    totals = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    extra = (F.col("rows") - F.col("distinct_rows")).cast("long")
    return totals.select((extra > 0).alias("HasDuplicates"), extra.alias("ExtraRows"))
