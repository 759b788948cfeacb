"""Join helpers: size-checked broadcasts and NULL-safe joins back to detail rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import session

# A side is broadcast only after it has been counted and found no larger than
# this many rows; otherwise Spark shuffles both sides (and adaptive execution
# splits skewed partitions).
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df`` as is.

    The row count is measured (``limit(max_rows + 1).count()``) unless the
    caller already knows it.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lname, rname in pairs:
        cond = cond & left[lname].eqNullSafe(right[rname])
    return cond


def attach(detail: DataFrame, summary: DataFrame, keys: list[str], *, how: str = "left",
           max_broadcast_rows: int = BROADCAST_ROWS, known_rows: int | None = None,
           materialize: bool = False) -> DataFrame:
    """Join ``summary`` (one row per key) back onto ``detail`` by ``keys``, NULL
    matching NULL, keeping ``detail``'s columns first and the key columns once.

    ``materialize`` stores ``summary`` first (it is usually an aggregate of the
    detail rows), so sizing it and joining it do not aggregate twice.
    """
    if materialize:
        summary = session.materialize(summary)
    renamed = summary
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    renamed = bounded_broadcast(renamed, max_broadcast_rows, known_rows)
    cond = null_safe_condition(detail, renamed, [(k, f"__key_{k}") for k in keys])
    return detail.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])


def attach_group_aggregates(df: DataFrame, keys: list[str], aggregates: list[Column], *,
                            max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add per-group aggregates to every row, like ``agg(...) OVER (PARTITION BY keys)``.

    The aggregate runs with map-side partial aggregation, so a key holding a
    large share of the rows costs no more than any other; the result is stored
    once and joined back instead of sorting all rows of a group in one task.
    """
    summary = df.groupBy(*keys).agg(*aggregates)
    return attach(df, summary, keys, how="inner", max_broadcast_rows=max_broadcast_rows, materialize=True)
