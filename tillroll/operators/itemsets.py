"""Items that often occur in the same groups, such as products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.session import materialize

# Groups whose pairs are looked up instead of being generated.
MOST_SET_ASIDE = 1_000


def frequent_pairs(members: DataFrame, group: str, item: str, least: int) -> DataFrame:
    """``a``, ``b`` (``a < b``) and ``together``, the number of groups holding both, where it is at least ``least``.

    ``members`` has distinct rows of ``group`` and ``item``.  Items in too few
    groups are dropped first.  The pairs of a group grow with the square of its
    size, so the largest groups are set aside, fewer of them than ``least``: a
    frequent pair must then also occur in one of the others, and what the
    largest groups add is looked up for those pairs only.
    """
    often = members.groupBy(item).count().where(F.col("count") >= least).select(item)
    kept = materialize(members.join(bounded_broadcast(materialize(often)), item, "left_semi"))
    set_aside = min(least - 1, MOST_SET_ASIDE)
    largest = kept.groupBy(group).count().orderBy(F.desc("count"), group).limit(set_aside)
    largest = F.broadcast(materialize(largest.select(group)))
    usual = kept.join(largest, group, "left_anti")
    pairs = usual.withColumnRenamed(item, "a").join(usual.withColumnRenamed(item, "b"), group).where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("usual")).where(F.col("usual") >= least - set_aside)
    aside = kept.join(largest, group, "left_semi").groupBy(item).agg(F.collect_list(group).alias("groups"))
    for side in ("a", "b"):
        counted = counted.join(aside.select(F.col(item).alias(side), F.col("groups").alias(f"{side}_groups")), side, "left")
    shared = F.when(F.col("a_groups").isNull() | F.col("b_groups").isNull(), 0).otherwise(
        F.size(F.array_intersect("a_groups", "b_groups")))
    return counted.select("a", "b", (F.col("usual") + shared).alias("together")).where(F.col("together") >= least)
