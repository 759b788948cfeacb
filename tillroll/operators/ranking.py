"""Ranks over a whole table, and the first row of each group.

``RANK``, ``DENSE_RANK`` and ``CUME_DIST`` depend only on a row's value, not
on its neighbours.  So they are computed on the table of distinct values with
their counts (built with map-side partial aggregation, so a value repeated a
billion times is one row), ordered with the distributed running sums of
:mod:`tillroll.operators.ordering`, and joined back by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import joins, ordering
from tillroll.operators.ordering import SortKey


def value_ranks(df: DataFrame, value: str, *, descending: bool = False, nulls_first: bool | None = None,
                group: list[str] = (), rank: str | None = None, dense_rank: str | None = None,
                cume_dist: str | None = None, rows_per_bucket: int | None = None,
                max_broadcast_rows: int = joins.BROADCAST_ROWS) -> DataFrame:
    """Add rank columns ordered by ``value`` (ties share a rank), over the whole
    table or within each ``group`` (``PARTITION BY group``).

    * ``rank``: 1 + number of rows strictly before (gaps after ties), int;
    * ``dense_rank``: 1 + number of distinct values strictly before, int;
    * ``cume_dist``: rows at or before (ties included) / all rows, double
      (whole-table ranks only).
    """
    group = list(group)
    if cume_dist and group:
        raise ValueError("cume_dist is computed over the whole table only")
    keys = [SortKey(g) for g in group] + [SortKey("__value", descending, nulls_first)]
    counts = df.groupBy(*group, F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__count"))
    sums = {"__through": "__count", "__distinct": None}
    ranked, totals = ordering.with_running_sums(counts, keys, sums, group=group, rows_per_bucket=rows_per_bucket,
                                                materialize=True)
    n_rows = totals["__through"]
    cols = []
    if rank:
        cols.append((F.col("__through") - F.col("__count") + 1).cast("int").alias(rank))
    if dense_rank:
        cols.append(F.col("__distinct").cast("int").alias(dense_rank))
    if cume_dist:
        cols.append((F.col("__through").cast("double") / F.lit(float(max(n_rows, 1)))).alias(cume_dist))
    summary = ranked.select(*group, F.col("__value").alias(value), *cols)
    return joins.attach(df, summary, [*group, value], how="inner", max_broadcast_rows=max_broadcast_rows,
                        known_rows=totals["__distinct"])


def _ascending_parts(key: SortKey, dtype: T.DataType) -> list[Column]:
    """Columns whose ascending (NULL-first) order equals ``key``'s order."""
    c = F.col(key.column)
    flag = c.isNotNull() if key.nulls_go_first else c.isNull()
    if not key.descending:
        return [flag, c]
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return [flag, -c.cast("decimal(38,0)") if not isinstance(dtype, T.DecimalType) else -c]
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return [flag, -c.cast("double")]
    if isinstance(dtype, T.DateType):
        return [flag, -F.unix_date(c)]
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported here")


def first_per_group(df: DataFrame, group: list[str], order: list[SortKey], columns: list[str]) -> DataFrame:
    """One row per group: the first row in ``order`` (``ROW_NUMBER() ... = 1``).

    Computed as one ``min`` over a struct whose leading fields encode the
    order, so partial aggregation keeps a hot group cheap.  ``order`` must end
    with a unique key so the chosen row is well defined.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for k in order:
        parts.extend(_ascending_parts(k, types[k.column]))
    payload = [c for c in columns if c not in group]
    best = F.min(F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)],
                          *[F.col(c).alias(f"p_{c}") for c in payload])).alias("__best")
    picked = df.groupBy(*group).agg(best)
    return picked.select(*[F.col(g) if g in group else F.col("__best").getField(f"p_{g}").alias(g)
                           for g in columns])


def top_n_per_group(df: DataFrame, group: list[str], order: list[SortKey], n: int, number: str) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``number``
    (``ROW_NUMBER() OVER (PARTITION BY group ORDER BY ...) <= n``).

    Spark plans this filter with a partial group limit before the shuffle:
    each task sorts its own split and sends on at most ``n`` rows per group,
    so a group holding a large share of the rows still shuffles only ``n``
    rows per task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    ``order`` should end with a unique key so the chosen rows are well defined.
    """
    window = Window.partitionBy(*group).orderBy(*[k.order() for k in order])
    return df.withColumn(number, F.row_number().over(window)).where(F.col(number) <= n)
