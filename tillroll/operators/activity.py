"""Distinct counts over any period from one small stored sketch per day.

A sketch estimates how many different ids it has seen, and two sketches combine
into the one of both days together.  Overlaps do no harm, so a period of any
length is covered by two spans whose length is a power of two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8%, and 16 KB a day.
SKETCH_SIZE = 14


def daily_sketches(rows: DataFrame, day: str, counted: str) -> DataFrame:
    """``Day`` and the ``Sketch`` of the different ``counted`` values on it; NULLs are left out."""
    known = rows.where(F.col(day).isNotNull() & F.col(counted).isNotNull())
    return known.groupBy(F.col(day).alias("Day")).agg(F.hll_sketch_agg(counted, SKETCH_SIZE).alias("Sketch"))


def combined(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def distinct_in_period(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row: ``Distinct``, the estimate for the days from ``first`` to ``last`` (ISO dates, included)."""
    within = sketches.where(F.col("Day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("Sketch")), F.lit(0)).alias("Distinct"))


def distinct_up_to_each_day(sketches: DataFrame, periods: dict[str, int]) -> DataFrame:
    """``Day`` and, for each ``name: days`` of ``periods``, the estimate for the days that end with it.

    One row per stored day.  The windows run over one row per calendar day.
    """
    calendar = sketches.agg(F.explode(F.sequence(F.min("Day"), F.max("Day"))).alias("Day"))
    spans, by_day = calendar.join(sketches, "Day", "left").withColumn("span1", F.col("Sketch")), Window.orderBy("Day")
    longest, length = max(periods.values()), 1
    while 2 * length <= longest:
        earlier = F.lag(f"span{length}", length).over(by_day)
        spans = spans.withColumn(f"span{2 * length}", combined(F.col(f"span{length}"), earlier))
        length *= 2
    for name, days in periods.items():
        span = 1 << (days.bit_length() - 1)
        earlier = F.lag(f"span{span}", days - span).over(by_day) if days > span else F.col(f"span{span}")
        spans = spans.withColumn(name, F.hll_sketch_estimate(combined(F.col(f"span{span}"), earlier)))
    return spans.where("Sketch IS NOT NULL").select("Day", *periods)
