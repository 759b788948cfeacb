"""Reporting hierarchies stored as ``(id, parent_id)`` columns.

Levels come from a recursive common table expression, walked down from the
roots (rows whose parent is NULL).  Rows whose parent does not exist, rows in a
cycle and everyone below them are never reached.  Each recursion step is a
join of the current level with the table, so the work grows with the number
of rows, not with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LEVEL = 100


def levels(spark: SparkSession, df: DataFrame, id_col: str, parent_col: str, *, carry: list[str] = (),
           max_level: int = MAX_LEVEL, with_path: bool = False) -> DataFrame:
    """Rows reachable from a root with ``Level`` (roots are 1).

    ``carry`` columns are passed through.  ``with_path`` adds ``Path``, the
    ids from the root down to the row itself.  A hierarchy deeper than
    ``max_level`` makes the job fail rather than return a partial result.
    """
    cols = [id_col, parent_col, *[c for c in carry if c not in (id_col, parent_col)]]
    anchor_cols = ", ".join(f"`{c}`" for c in cols)
    step_cols = ", ".join(f"e.`{c}`" for c in cols)
    path_anchor = f", array(`{id_col}`) AS Path" if with_path else ""
    path_step = f", concat(h.Path, array(e.`{id_col}`))" if with_path else ""
    query = f"""
        WITH RECURSIVE h MAX RECURSION LEVEL {int(max_level)} AS (
            SELECT {anchor_cols}, 1 AS Level{path_anchor}
            FROM {{src}} WHERE `{parent_col}` IS NULL
            UNION ALL
            SELECT {step_cols}, h.Level + 1{path_step}
            FROM {{src}} e JOIN h ON e.`{parent_col}` = h.`{id_col}`
        )
        SELECT * FROM h
    """
    return spark.sql(query, src=df.select(*cols))


def unreachable(spark: SparkSession, df: DataFrame, id_col: str, parent_col: str, *,
                max_level: int = MAX_LEVEL) -> DataFrame:
    """Rows that no walk from a root reaches (missing manager or a cycle)."""
    reached = levels(spark, df, id_col, parent_col, max_level=max_level).select(F.col(id_col).alias("__id"))
    return df.join(reached, df[id_col] == reached["__id"], "left_anti")


def subtree_totals(spark: SparkSession, df: DataFrame, id_col: str, parent_col: str, own: DataFrame,
                   own_value: str, *, max_level: int = MAX_LEVEL) -> DataFrame:
    """For every reachable row: its level, its own value and the total over its
    whole subtree (itself and everyone below, at any depth).

    ``own`` holds ``(id_col, own_value)`` with one row per id; ids missing
    from it count 0.  Each row's root-to-self path is exploded, so a value is
    credited to every ancestor with one join and one aggregation.
    """
    reached = levels(spark, df, id_col, parent_col, max_level=max_level, with_path=True)
    valued = (reached.join(own, id_col, "left")
              .withColumn(own_value, F.coalesce(F.col(own_value), F.lit(0)).cast("long")))
    credited = (valued.select(F.explode("Path").alias("__ancestor"), F.col(own_value).alias("__v"))
                .groupBy("__ancestor").agg(F.sum("__v").alias("__team")))
    return (valued.join(credited, valued[id_col] == credited["__ancestor"], "left")
            .select(id_col, F.col("Level").cast("int").alias("Level"), own_value,
                    F.col("__team").cast("long").alias("__team")))
