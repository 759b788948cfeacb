"""Visits and ordered steps in event logs.

Events of one user are never gathered: windows run per user and day, so a user
with a large share of all events is spread over the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, user: str, time: str, event: str, gap: str) -> DataFrame:
    """``user``, ``SessionStart``, ``SessionEnd`` and ``Events`` for every unbroken run of a user's events.

    A run ends where the next event is more than ``gap`` later (an interval such
    as ``30 minutes``).  ``Events`` counts different ``event`` values.  Rows with
    a NULL user or time are left out.
    """
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(
        F.col(user).alias("user"), F.col(time).alias("time"), F.col(event).alias("event"), F.to_date(time).alias("day"))
    in_day = Window.partitionBy("user", "day").orderBy("time")
    pause = F.expr(f"INTERVAL {gap}")
    broken = rows.withColumn("break", F.when(F.col("time") > F.lag("time").over(in_day) + pause, F.col("time")))
    broken = broken.withColumn("began", F.last("break", ignorenulls=True).over(in_day))

    # What the first events of a day belong to follows from one row per user and day.
    days = broken.groupBy("user", "day").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.max("break").alias("last_break"))
    by_day = Window.partitionBy("user").orderBy("day")
    before = F.lag("last").over(by_day)
    days = days.withColumn("new", F.when(before.isNull() | (F.col("first") > before + pause), F.col("first")))
    earlier = F.last(F.coalesce("last_break", "new"), ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user", "day", F.coalesce("new", earlier).alias("opening"))

    found = broken.join(days, ["user", "day"]).groupBy("user", F.coalesce("began", "opening").alias("SessionStart"))
    return found.agg(F.max("time").alias("SessionEnd"), F.count_distinct("event").alias("Events")).withColumnRenamed("user", user)


def furthest_steps(events: DataFrame, user: str, time: str, kind: str, steps: list[str]) -> DataFrame:
    """``user`` and ``Step``, the last of ``steps`` (from 1) that the user completed in order.

    A step is completed by events of the kinds up to it, each strictly later than
    the one before and the last within 24 hours of the first.  Users without the
    first step are absent, as are rows with a NULL.
    """
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull() & F.col(kind).isin(steps)).select(
        F.col(user).alias("user"), F.col(time).alias("time"), F.col(kind).alias("kind")).distinct()
    # A journey spans two days at most, so each day is searched together with the day before.
    day = F.to_date("time")
    rows = rows.withColumn("day", F.explode(F.array(day, F.date_add(day, 1))))
    started = "started1"
    rows = rows.withColumn(started, F.when(F.col("kind") == steps[0], F.col("time")))
    reached = F.when(F.col(started).isNotNull(), 1)
    for number, step in enumerate(steps[1:], 2):
        # The latest first event leaves most time for the rest.
        latest = F.expr(f"max(started{number - 1}) OVER (PARTITION BY user, day ORDER BY time "
                        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
        rows = rows.withColumn("latest", latest)
        in_time = (F.col("kind") == step) & (F.col("time") <= F.col("latest") + F.expr("INTERVAL 24 HOURS"))
        rows = rows.withColumn(f"started{number}", F.when(in_time, F.col("latest")))
        reached = F.when(F.col(f"started{number}").isNotNull(), number).otherwise(reached)
    return rows.groupBy("user").agg(F.max(reached).alias("Step")).where("Step IS NOT NULL").withColumnRenamed("user", user)
