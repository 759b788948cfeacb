"""Reports over the log of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import journeys
from tillroll.sources import tables

FUNNEL = ["signup", "view", "click", "purchase"]


def user_sessions(spark: SparkSession, tables_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits: events at most ``gap`` apart belong to the same one."""
    return journeys.sessions(tables.events(spark, tables_dir), "user_id", "ts", "event_id", gap)


def user_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users get from signup to purchase step by step within 24 hours."""
    furthest = journeys.furthest_steps(tables.events(spark, tables_dir), "user_id", "ts", "event_type", FUNNEL)
    counts = furthest.agg(*[F.count_if(F.col("Step") >= k).alias(f"u{k}") for k in range(1, len(FUNNEL) + 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("Step"), F.lit(step).alias("EventType"), F.col(f"u{k}").alias("Users"))
        for k, step in enumerate(FUNNEL, 1)])))
