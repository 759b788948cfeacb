"""Versioned rows: the newest version per key, the stale ones, and merges.

A versioned table holds several rows per key that differ in a version column
(a creation time).  Rows equal in key and version are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import session
from tillroll.operators import joins, ordering
from tillroll.operators.ordering import sort_keys

# Versions whose copies exceed this many rows are numbered in chunks that are
# spread over tasks, so one heavily copied row does not load a single task.
COPY_CHUNK = 1_000_000


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (copies once).

    A single ``max`` over a struct led by the version: partial aggregation
    collapses copies and versions on the map side.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("__v"), *[F.col(c).alias(f"__c_{c}") for c in others]))
    picked = df.groupBy(key).agg(best.alias("__best"))
    return picked.select(*[
        F.col(key) if c == key else
        F.col("__best.__v").alias(c) if c == version else
        F.col(f"__best.__c_{c}").alias(c)
        for c in df.columns
    ])


def numbered_versions(df: DataFrame, key: str, version: str, number: str = "rn") -> DataFrame:
    """Every row with its position ``number`` among the rows of its key, newest
    first (``ROW_NUMBER() OVER (PARTITION BY key ORDER BY version DESC)``).

    Copies are counted per key and version first.  Only those counts are put in
    order and stored; running sums that restart per key then number them, so
    neither a heavily copied row nor a key with very many versions lands in a
    single task.  A row with ``c`` copies at position ``s`` stands for positions
    ``s .. s+c-1``; they are generated by ``explode``, in chunks spread over
    tasks when ``c`` is large.
    """
    cols = df.columns
    others = [c for c in cols if c not in (key, version)]
    counts = session.materialize(df.groupBy(key, version).agg(F.count(F.lit(1)).alias("__copies")))
    most_copies = counts.agg(F.max("__copies")).collect()[0][0] or 0
    counts, _ = ordering.with_running_sums(counts, sort_keys(key, f"{version} desc"), {"__through": "__copies"}, group=[key])
    rows = df.groupBy(key, version).agg(F.any_value(F.struct(*others)).alias("__row"))
    versions = joins.attach(rows, counts, [key, version], how="inner").select(
        key, version, *[F.col("__row")[c].alias(c) for c in others], "__copies",
        (F.col("__through") - F.col("__copies") + 1).alias("__start"))

    def expand(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(F.sequence(F.col("__start"), F.col("__start") + F.col("__copies") - 1))
                           .alias(number), *cols)

    if most_copies <= COPY_CHUNK:
        out = expand(versions)
    else:
        large = versions.where(F.col("__copies") > COPY_CHUNK)
        chunk_starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / COPY_CHUNK).cast("long"))
        chunks = (large.select("*", F.explode(chunk_starts).alias("__chunk"))
                  .repartition(key, "__chunk"))
        lo = F.col("__start") + F.col("__chunk") * COPY_CHUNK
        hi = F.least(lo + COPY_CHUNK - 1, F.col("__start") + F.col("__copies") - 1)
        large_rows = chunks.select(F.explode(F.sequence(lo, hi)).alias(number), *cols)
        out = expand(versions.where(F.col("__copies") <= COPY_CHUNK)).unionByName(large_rows)
    return out.select(F.col(number).cast("int").alias(number), *cols)


def stale_versions(df: DataFrame, key: str, version: str, number: str = "rn") -> DataFrame:
    """All rows but the newest of each key, with their position (2, 3, ...).
    An exact copy of the newest row is stale too."""
    return numbered_versions(df, key, version, number).where(F.col(number) > 1)


def merge_latest(current: DataFrame, updates: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``updates`` into ``current`` keeping the newest version per key.

    A row of ``current`` is replaced only by a strictly newer update; on equal
    versions the current row stays.  Merging the same updates again changes
    nothing.
    """
    cols = current.columns
    tagged = (current.select(*cols, F.lit(1).alias("__keep"))
              .unionByName(updates.select(*cols, F.lit(0).alias("__keep"))))
    others = [c for c in cols if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("__v"), F.col("__keep"),
                          *[F.col(c).alias(f"__c_{c}") for c in others]))
    picked = tagged.groupBy(key).agg(best.alias("__best"))
    return picked.select(*[
        F.col(key) if c == key else
        F.col("__best.__v").alias(c) if c == version else
        F.col(f"__best.__c_{c}").alias(c)
        for c in cols
    ])
