"""What changed between two loads of a table with a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that differs: ``Change``, ``ChangedColumns`` and the row's values.

    ``Change`` is ``insert``, ``delete`` or ``update``; an update names the
    columns that differ, comma-joined in table order.  The values are those of
    the new row, or of the old one for a delete.  NULL equals only NULL.  Both
    loads need the same columns and at most one row per key.
    """
    others = [c for c in new.columns if c != key]
    held = lambda rows: rows.select(key, F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    both = held(old).alias("old").join(held(new).alias("new"), key, "full_outer")
    was, now = F.col("old.row"), F.col("new.row")
    differ = [~was[c].eqNullSafe(now[c]) for c in others]
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in zip(others, differ)])
    change = F.when(was.isNull(), "insert").when(now.isNull(), "delete").otherwise("update")
    found = both.where(was.isNull() | now.isNull() | reduce(lambda a, b: a | b, differ)).select(
        key, change.alias("Change"), F.when(change == "update", changed).otherwise("").alias("ChangedColumns"),
        F.coalesce(now, was).alias("row"))
    return found.select(key, "Change", "ChangedColumns", *[F.col("row")[c].alias(c) for c in others])


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new load, from the old one and its ``load_changes``."""
    kept = old.join(changes.select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(changes.where("Change <> 'delete'").select(old.columns))
