"""Reports over archived order versions, and merging them into live orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import session
from tillroll.functions import month_start
from tillroll.operators import changes, ordering, versions
from tillroll.operators.ordering import sort_keys
from tillroll.sources import keyed, tables


def archive_stale_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows that are not the newest version of their order, with their
    position ``rn`` (newest is 1; a copy of the newest row is stale)."""
    a = tables.orders_archive(spark, tables_dir)
    return versions.stale_versions(a, "OrderID", "CreationTime", "rn").select("rn", *tables.ORDER_COLUMNS)


def archive_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the newest version of each archived order."""
    a = tables.orders_archive(spark, tables_dir)
    return versions.latest_versions(a, "OrderID", "CreationTime")


def orders_union_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live and archived orders together; only rows equal in every column merge."""
    o = tables.orders(spark, tables_dir)
    a = tables.orders_archive(spark, tables_dir)
    return o.union(a).distinct()


def merge_current_state(spark: SparkSession, live: DataFrame, archive: DataFrame, root: str) -> DataFrame:
    """Upsert live and archived versions into the current-orders table at ``root``.

    The stored version of a row is its CreationTime and whether it is live, so
    a live row wins a tie even over an archived one stored earlier.
    """
    version = lambda is_live: F.struct("CreationTime", F.lit(is_live).alias("IsLive")).alias("Version")
    rows = live.select("*", version(True)).unionByName(archive.select("*", version(False)))
    keyed.upsert_latest(spark, root, rows, "OrderID", "Version")
    stored = keyed.read_table(spark, root, rows.schema)
    return live.limit(0) if stored is None else stored.drop("Version")


def orders_current_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The newest version of every order across live and archived rows, kept
    in a stored table keyed by OrderID (a fresh one unless ``root`` is given)."""
    root = root or session.fresh_dir(spark, "orders_current_state")
    live = tables.orders(spark, tables_dir)
    archive = tables.orders_archive(spark, tables_dir)
    return merge_current_state(spark, live, archive, root).select(*tables.ORDER_COLUMNS)


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with the period in which it was valid.

    A version is one CreationTime of an order; the live row stands for it if
    there is one.  Versions are numbered across sorted buckets, so an order
    with very many versions does not end up in one task.
    """
    others = [c for c in tables.ORDER_COLUMNS if c not in ("OrderID", "CreationTime")]
    live, archived = tables.orders(spark, tables_dir), tables.orders_archive(spark, tables_dir)
    rows = live.withColumn("IsLive", F.lit(True)).unionByName(archived.withColumn("IsLive", F.lit(False)))
    row = F.max(F.struct("IsLive", *others)).alias("row")
    distinct = session.materialize(rows.groupBy("OrderID", F.col("CreationTime").alias("ValidFrom")).agg(row))
    keys = sort_keys("OrderID", "ValidFrom")
    numbered, _ = ordering.with_running_sums(distinct, keys, {"Version": None}, group=["OrderID"])
    periods = ordering.with_neighbours(numbered, keys, {"ValidFrom": "ValidTo"}, direction="next", group=["OrderID"])
    return periods.select("OrderID", F.col("Version").cast("int").alias("Version"), "ValidFrom", "ValidTo",
                          F.col("ValidTo").isNull().alias("IsCurrent"), *[F.col(f"row.{c}") for c in others])


def orders_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from the newest archived version of each order to the live orders."""
    return changes.load_changes(archive_latest_versions(spark, tables_dir), tables.orders(spark, tables_dir), "OrderID")


def order_status_at_month_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales per status at every month end, as the records were then.

    An order's newest version of a month counts from that month's end until the
    order's next version, so each adds to a status once and is taken off once;
    running totals of those changes give every month end without joining orders
    to dates.
    """
    live, archived = tables.orders(spark, tables_dir), tables.orders_archive(spark, tables_dir)
    rows = live.withColumn("IsLive", F.lit(True)).unionByName(archived.withColumn("IsLive", F.lit(False)))
    newest = rows.groupBy("OrderID", month_start("CreationTime").alias("Month")).agg(
        F.max(F.struct("CreationTime", "IsLive", "OrderStatus", "Sales")).alias("row"))
    until = F.lead("Month").over(Window.partitionBy("OrderID").orderBy("Month"))
    sales = F.col("row.Sales").cast("long")
    step = lambda month, sign: F.struct(
        month.alias("Month"), F.lit(sign).alias("Orders"), (sign * sales).alias("Sales"),
        F.when(sales.isNull(), 0).otherwise(sign).alias("Priced"))
    steps = newest.withColumn("Until", until).select(
        F.col("row.OrderStatus").alias("OrderStatus"), F.inline(F.array(step(F.col("Month"), 1), step(F.col("Until"), -1))))
    monthly = session.materialize(steps.where("Month IS NOT NULL").groupBy("OrderStatus", "Month").agg(
        *[F.sum(c).alias(c) for c in ("Orders", "Sales", "Priced")]))
    last = monthly.select(F.max("Month")).scalar()
    every = monthly.groupBy("OrderStatus").agg(F.min("Month").alias("First")).select(
        "OrderStatus", F.explode(F.sequence("First", last, F.expr("INTERVAL 1 MONTH"))).alias("Month"))
    so_far = Window.partitionBy("OrderStatus").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.unionByName(every, allowMissingColumns=True).groupBy("OrderStatus", "Month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("Orders", "Sales", "Priced")]).select(
        "OrderStatus", "Month", *[F.sum(c).over(so_far).alias(c) for c in ("Orders", "Sales", "Priced")])
    return totals.where("Orders > 0").select(
        F.last_day("Month").alias("ReportDate"), "OrderStatus", "Orders",
        F.when(F.col("Priced") > 0, F.col("Sales")).alias("Sales"))
