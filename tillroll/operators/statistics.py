"""Summary statistics: counts, means, deviations, extremes and quartiles.

Exact quartiles interpolate between the two nearest ranks (position
``p * (n - 1)`` counting from 0).  Instead of holding every value of a column
in one aggregation buffer, the values are counted per distinct value, ordered
with distributed running sums and only the handful of rows that hold the
wanted ranks come back to the driver.  The approximate variant uses Spark's
``percentile_approx`` sketch in the same single pass as the other statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import session
from tillroll.operators import ordering
from tillroll.operators.ordering import SortKey

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000


def _long_form(values: dict[str, Column], df: DataFrame) -> DataFrame:
    """One row per (column name, non-NULL value) as doubles."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), expr.cast("double").alias("value")) for name, expr in values.items()
    ])).alias("__kv")).select("__kv.name", "__kv.value")
    return stacked.where(F.col("value").isNotNull())


def value_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``(name, value, n)``: how often each non-NULL value occurs per column,
    stored once (map-side combined, so a repeated value is one row)."""
    long = _long_form(values, df)
    return session.materialize(long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))


def exact_quantiles(df: DataFrame, values: dict[str, Column], probs=QUARTILES, *,
                    rows_per_bucket: int | None = None, counts: DataFrame | None = None
                    ) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns, computed together
    (from ``counts`` of :func:`value_counts` when given)."""
    counts = value_counts(df, values) if counts is None else counts
    keys = [SortKey("name"), SortKey("value")]
    per_name_rows = counts.groupBy("name").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("rows")).collect()
    per_name = {r["name"]: int(r["total"]) for r in per_name_rows}
    cum, _ = ordering.with_running_sums(counts, keys, {"through": "n"}, rows_per_bucket=rows_per_bucket,
                                        n_rows=sum(int(r["rows"]) for r in per_name_rows))
    start, offset = {}, 0
    for name in sorted(per_name):
        start[name] = offset
        offset += per_name[name]
    wanted: dict[str, list[int]] = {}
    for name, n in per_name.items():
        ranks = set()
        for p in probs:
            pos = p * (n - 1)
            ranks.update({math.floor(pos), math.ceil(pos)})
        wanted[name] = sorted(ranks)
    # rank r (0-based within a column) lies in the row with first <= r < through
    cond = F.lit(False)
    for name, ranks in wanted.items():
        first = F.col("through") - F.col("n") - F.lit(start[name])
        last = F.col("through") - F.lit(start[name])
        hit = F.lit(False)
        for r in ranks:
            hit = hit | ((first <= r) & (F.lit(r) < last))
        cond = cond | ((F.col("name") == name) & hit)
    rows = cum.where(cond).select("name", "value", "n", "through").collect()
    located: dict[str, dict[int, float]] = {name: {} for name in values}
    for row in rows:
        name = row["name"]
        lo = int(row["through"]) - int(row["n"]) - start[name]
        hi = int(row["through"]) - start[name]
        for r in wanted[name]:
            if lo <= r < hi:
                located[name][r] = float(row["value"])
    out = {}
    for name in values:
        n = per_name.get(name, 0)
        if n == 0:
            out[name] = [None for _ in probs]
            continue
        res = []
        for p in probs:
            pos = p * (n - 1)
            a, b = located[name][math.floor(pos)], located[name][math.ceil(pos)]
            res.append(a + (pos - math.floor(pos)) * (b - a))
        out[name] = res
    return out


def describe(df: DataFrame, values: dict[str, Column], *, no_std: tuple[str, ...] = (), approximate: bool = False,
             rows_per_bucket: int | None = None) -> DataFrame:
    """One row per named column: Count, Mean, Std, Min, Q25, Q50, Q75, Max.

    ``values`` maps output names to numeric expressions over ``df``; names in
    ``no_std`` get a NULL Std (dates).  Std is the sample deviation, NULL
    below two values.  The exact variant computes everything from the stored
    value counts (the input is processed once; the deviation takes a second,
    centred pass over the counts for accuracy); the approximate variant is a
    single aggregation pass with sketch quartiles.
    """
    if not approximate:
        return _describe_exact(df, values, no_std, rows_per_bucket)
    aggs = []
    for i, (name, expr) in enumerate(values.items()):
        v = expr.cast("double")
        std = F.lit(None).cast("double") if name in no_std else F.stddev_samp(v)
        aggs.append(F.struct(F.lit(name).alias("Column"), F.count(v).alias("Count"), F.avg(v).alias("Mean"),
                             std.alias("Std"), F.min(v).alias("Min"),
                             F.percentile_approx(v, list(QUARTILES), APPROX_ACCURACY).alias("Q"),
                             F.max(v).alias("Max")).alias(f"s{i}"))
    one = df.agg(*aggs)
    stats = one.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(values))])).alias("s")).select("s.*")
    return stats.select(
        "Column", F.col("Count").cast("long").alias("Count"), "Mean", "Std", "Min",
        *[F.col("Q").getItem(i).alias(q) for i, q in enumerate(["Q25", "Q50", "Q75"])], "Max",
    )


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("Column", T.StringType()), T.StructField("Count", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["Mean", "Std", "Min", "Q25", "Q50", "Q75", "Max"]],
])


def _describe_exact(df: DataFrame, values: dict[str, Column], no_std: tuple[str, ...],
                    rows_per_bucket: int | None) -> DataFrame:
    counts = value_counts(df, values)
    first = {r["name"]: r for r in counts.groupBy("name").agg(
        F.sum("n").alias("cnt"), F.sum(F.col("n") * F.col("value")).alias("s1"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    means = {name: r["s1"] / r["cnt"] for name, r in first.items()}
    centred = {}
    if means:
        mean_of = F.lit(None).cast("double")
        for name, m in means.items():
            mean_of = F.when(F.col("name") == name, F.lit(m)).otherwise(mean_of)
        centred = {r["name"]: r["ss"] for r in counts.groupBy("name").agg(
            F.sum(F.col("n") * F.pow(F.col("value") - mean_of, 2)).alias("ss")).collect()}
    quartiles = exact_quantiles(df, values, rows_per_bucket=rows_per_bucket, counts=counts)
    rows = []
    for name in values:
        r = first.get(name)
        if r is None:
            rows.append((name, 0, None, None, None, None, None, None, None))
            continue
        n = int(r["cnt"])
        std = None if (name in no_std or n < 2) else math.sqrt(centred[name] / (n - 1))
        q = quartiles[name]
        rows.append((name, n, means[name], std, float(r["lo"]), q[0], q[1], q[2], float(r["hi"])))
    # One row per described column, from a few small aggregates of the counts.
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)
