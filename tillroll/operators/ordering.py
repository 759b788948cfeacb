"""Distributed global ordering: row numbers, running sums and neighbours.

A window with no ``PARTITION BY`` (or one partitioned by a key that holds a
large share of the rows) makes Spark send those rows through a single task.
The functions here compute the same results over a *total* order while the
work stays spread out: Spark range-partitions the rows by the whole sort key, so
even a value that a third of the rows share is split by its tie-breakers; the
sorted partitions are stored; each is numbered or summed by itself, and one row
per partition carries what comes before it.

A table of at most ``ROWS_PER_BUCKET`` rows is one bucket and takes the plain
window.  The sort keys must identify rows uniquely (append a key column as a
tie-breaker).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import session
from tillroll.operators import joins

# Rows per bucket when the caller gives no size (read at call time).
ROWS_PER_BUCKET = 2_000_000

BUCKET = "__bucket"
AT = "__at"
INDEX_BITS = 33  # monotonically_increasing_id() holds the partition above and the row below


@dataclass(frozen=True)
class SortKey:
    """One sort column: direction and NULL placement (Spark's defaults when
    ``nulls_first`` is None: first when ascending, last when descending)."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def sort_keys(*specs: str | SortKey) -> list[SortKey]:
    """Parse ``"Sales desc"``, ``"OrderID"``, ``"AvgDays asc nulls last"``."""
    out = []
    for spec in specs:
        if isinstance(spec, SortKey):
            out.append(spec)
            continue
        words = spec.split()
        name, rest = words[0], [w.lower() for w in words[1:]]
        desc = "desc" in rest
        nulls_first = None
        if "nulls" in rest:
            nulls_first = rest[rest.index("nulls") + 1] == "first"
        out.append(SortKey(name, desc, nulls_first))
    return out


def in_buckets(df: DataFrame, keys: list[SortKey], rows_per_bucket: int | None,
               n_rows: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with its bucket (``BUCKET``) and place (``AT``) in the total order, and the number of buckets.

    Several buckets are range partitions, stored once in sorted order; a single
    one stays as it is and has no ``AT``.
    """
    n_rows = df.count() if n_rows is None else n_rows
    buckets = max(1, -(-n_rows // (rows_per_bucket or ROWS_PER_BUCKET)))
    if buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    order = [k.order() for k in keys]
    placed = df.repartitionByRange(buckets, *order).sortWithinPartitions(*order).withColumn(AT, F.monotonically_increasing_id())
    return session.materialize(placed.withColumn(BUCKET, F.shiftright(AT, INDEX_BITS))), buckets


def _bucket_order(keys: list[SortKey], buckets: int) -> list[Column]:
    return [k.order() for k in keys] if buckets == 1 else [F.col(AT)]


def with_running_sums(df: DataFrame, keys: list[SortKey], sums: dict[str, str | None], *,
                      group: list[str] = (), rows_per_bucket: int | None = None, n_rows: int | None = None,
                      materialize: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums over the total order ``keys``.

    ``sums`` maps an output column to a non-NULL numeric input column, or to
    None for a running row count (the 1-based row number).  With ``group``
    (the leading sort columns) the sums restart for every group, like
    ``SUM(...) OVER (PARTITION BY group ORDER BY ...)``; a group spanning
    several buckets carries its sum across them.  Returns the new DataFrame
    and the grand total of each sum (Python ints).  ``materialize``
    checkpoints ``df`` first: worth it when ``df`` is an aggregate of a much
    larger input, which counting the rows would otherwise compute once more.
    """
    group = list(group)
    assert [k.column for k in keys[: len(group)]] == group, "group columns must lead the sort keys"
    if materialize:
        df = session.materialize(df)
    placed, buckets = in_buckets(df, keys, rows_per_bucket, n_rows)
    weights = {out: F.lit(1).cast("long") if src is None else F.col(src).cast("long") for out, src in sums.items()}
    totals = placed.agg(*[F.coalesce(F.sum(w), F.lit(0)).alias(out) for out, w in weights.items()]).first()
    window = (Window.partitionBy(BUCKET, *group).orderBy(*_bucket_order(keys, buckets))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = placed.select("*", *[F.sum(w).over(window).alias(out) for out, w in weights.items()])
    if buckets > 1:
        # Only the groups that begin a bucket can have rows in an earlier one.
        earlier = placed
        if group:
            split = placed.where(F.col(AT).bitwiseAND((1 << INDEX_BITS) - 1) == 0).select(*group).distinct()
            earlier = joins.attach(placed, split, group, how="inner", known_rows=buckets)
        before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        carried = earlier.groupBy(BUCKET, *group).agg(*[F.sum(w).alias(out) for out, w in weights.items()])
        carried = session.materialize(carried.select(
            BUCKET, *group, *[F.sum(out).over(before).alias(f"__before_{out}") for out in sums]))
        summed = joins.attach(summed, carried, [BUCKET, *group], known_rows=buckets)
        summed = summed.withColumns({out: F.col(out) + F.coalesce(f"__before_{out}", F.lit(0)) for out in sums})
    return summed.select(*[F.col(f"`{c}`") for c in df.columns], *sums), {out: int(totals[out]) for out in sums}


def with_row_number(df: DataFrame, keys: list[SortKey], out: str, *,
                    rows_per_bucket: int | None = None, materialize: bool = False) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in the total order ``keys``.
    Returns the DataFrame and the row count.

    The stored buckets are sorted already, so a row's position follows from its
    place in the bucket and the sizes of those before.
    """
    if materialize:
        df = session.materialize(df)
    n_rows = df.count()
    placed, buckets = in_buckets(df, keys, rows_per_bucket, n_rows)
    if buckets == 1:
        number = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*_bucket_order(keys, buckets))).cast("long")
    else:
        before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        sizes = session.materialize(placed.groupBy(BUCKET).count().select(
            BUCKET, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")))
        placed = placed.join(F.broadcast(sizes), BUCKET)
        number = F.col("__before") + F.col(AT).bitwiseAND((1 << INDEX_BITS) - 1) + 1
    return placed.withColumn(out, number).select(*[F.col(f"`{c}`") for c in df.columns], out), n_rows


def ntile_of(row_number: Column, n_rows: int, tiles: int) -> Column:
    """NTILE from a 1-based row number: with ``q, r = divmod(n_rows, tiles)``
    the first ``r`` tiles hold ``q + 1`` rows and the others ``q``."""
    q, r = divmod(n_rows, tiles)
    big = r * (q + 1)
    first = F.floor((row_number - 1) / F.lit(q + 1)).cast("int") + 1
    if q == 0:
        return first
    rest = F.floor((row_number - 1 - big) / F.lit(q)).cast("int") + 1 + r
    return F.when(row_number <= big, first).otherwise(rest)


def with_neighbours(df: DataFrame, keys: list[SortKey], values: dict[str, str], *, direction: str = "next",
                    group: list[str] = (), exists: str | None = None,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Add the values of the next (``direction="next"``) or previous row.

    ``values`` maps an input column to its output column.  With ``group`` (the
    leading sort columns) the neighbour must belong to the same group, as in
    ``lead(v) OVER (PARTITION BY group ORDER BY ...)``.  ``exists`` names an
    optional boolean column telling whether a neighbour row exists, so that a
    default can be told apart from a NULL value.
    """
    assert direction in ("next", "previous")
    assert [k.column for k in keys[: len(group)]] == list(group), "group columns must lead the sort keys"
    shift, edge = (F.lead, F.min_by) if direction == "next" else (F.lag, F.max_by)
    placed, buckets = in_buckets(df, keys, rows_per_bucket)
    carried = F.struct(*[F.col(c) for c in dict.fromkeys([*values, *group])])
    neighbour = shift(carried, 1).over(Window.partitionBy(BUCKET).orderBy(*_bucket_order(keys, buckets)))
    found = placed.withColumn("__near", neighbour)
    if buckets > 1:
        # The row beyond a bucket's edge is the first (or last) one of the next bucket.
        edges = placed.groupBy(BUCKET).agg(edge(carried, AT).alias("__edge"))
        edges = session.materialize(edges.withColumn("__edge", shift("__edge", 1).over(Window.orderBy(BUCKET))))
        found = found.join(F.broadcast(edges), BUCKET).withColumn("__near", F.coalesce("__near", "__edge"))
    present = F.col("__near").isNotNull()
    for g in group:
        present = present & F.col(g).eqNullSafe(F.col("__near")[g])
    added = {target: F.when(present, F.col("__near")[c]) for c, target in values.items()}
    if exists:
        added[exists] = present
    return found.withColumns(added).select(*[F.col(f"`{c}`") for c in df.columns], *added)
