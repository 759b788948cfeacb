"""Comparisons of rows against a whole other set of rows.

``x > ANY (subquery)`` and ``x > ALL (subquery)`` are reduced to a few scalar
aggregates of the subquery (count, non-NULL count, min, max), computed once as
a scalar subquery; no row of one side is ever paired with a row of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greater_than_any(left: DataFrame, column: str, right: DataFrame, right_column: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` is greater than at least one non-NULL
    ``right_column`` value: greater than the smallest one."""
    lowest = right.select(F.min(right_column)).scalar()
    return left.where(F.col(column) > lowest)


def greater_than_all(left: DataFrame, column: str, right: DataFrame, right_column: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` is greater than every ``right_column`` value.

    With SQL's three-valued logic: an empty ``right`` lets every row pass (even
    a NULL ``column``); a NULL among the right values makes every comparison
    unknown, so no row passes; otherwise the value must exceed the largest.
    """
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count(right_column).alias("nn"),
                      F.max(right_column).alias("hi"))
    s = stats.select(F.struct("n", "nn", "hi")).scalar()
    passes = (s.getField("n") == 0) | ((s.getField("n") == s.getField("nn")) & (F.col(column) > s.getField("hi")))
    return left.where(passes)


def in_subquery(left: DataFrame, column: str, right: DataFrame, right_column: str) -> DataFrame:
    """Rows of ``left`` whose ``column`` equals some ``right_column`` value
    (``IN (subquery)``) as a left semi join; ``left``'s columns stay in place."""
    keys = right.select(F.col(right_column).alias("__in_key"))
    return left.join(keys, left[column] == keys["__in_key"], "left_semi")
