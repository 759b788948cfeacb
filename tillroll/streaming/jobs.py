"""Structured Streaming jobs over the order and retail tables.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating rows:

* ``start_ingest_orders``: append orders to a Parquet table (the file sink's
  commit log makes the output exactly-once);
* ``start_monthly_summary``: running monthly totals kept in the state store,
  changed months replaced in a stored table;
* ``start_latest_versions``: archive versions merged into a table keyed by
  OrderID, newest version winning;
* ``start_clean_retail``: the retail cleaning per micro-batch, with streaming
  de-duplication remembering every row already written;
* ``start_daily_sales``: daily sales by event time with a watermark; a day is
  written once the watermark passes it and later orders are dropped;
* ``start_later_versions``: orders joined with their later versions while both
  arrive, forgetting rows that can no longer find a match.

``start_*`` functions take a streaming DataFrame and return the running query.
The report functions (``orders_stream_ingest``, ``orders_stream_monthly_summary``,
``archive_stream_upsert_latest``, ``retail_stream_clean``,
``orders_stream_watermarked_daily_sales``, ``orders_stream_later_versions``) run a job over everything available
(``availableNow``) into a fresh folder and return the stored result.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import session
from tillroll.functions import micros_since_epoch, month_start, seconds_since_epoch
from tillroll.operators import cleaning
from tillroll.plans.retail import CLEAN_SCHEMA
from tillroll.sources import keyed, tables
from tillroll.streaming.sources import table_stream

MONTHLY_TOTALS = ["TotalSales", "TotalOrders", "TotalQuantities"]
DAILY_SCHEMA = T.StructType([T.StructField("Day", T.DateType()), T.StructField("TotalSales", T.LongType()),
                             T.StructField("Orders", T.LongType())])


def _paths(root: str) -> tuple[str, str]:
    return posixpath.join(root, "table"), posixpath.join(root, "checkpoint")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


# ---------------------------------------------------------------------------
# ingest

def start_ingest_orders(stream: DataFrame, root: str, *, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Append every streamed order to the Parquet table under ``root``."""
    table, checkpoint = _paths(root)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def orders_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ``shop_orders`` as a stream and return the stored table."""
    root = root or session.fresh_dir(spark, "orders_stream_ingest")
    stream = table_stream(spark, tables_dir, "shop_orders", max_files_per_trigger=max_files_per_trigger)
    start_ingest_orders(stream, root).awaitTermination()
    return spark.read.schema(tables.ORDERS_SCHEMA).parquet(_paths(root)[0])


# ---------------------------------------------------------------------------
# monthly summary

def start_monthly_summary(stream: DataFrame, root: str, *, available_now: bool = True,
                          interval: str | None = None) -> StreamingQuery:
    """Keep per-month totals in the state store; after each micro-batch the
    months it changed replace their stored partitions (no watermark: late orders
    are never dropped, and there is one state row per month)."""
    table, checkpoint = _paths(root)
    totals = stream.groupBy(month_start("OrderDate").alias("OrderMonth")).agg(
        F.sum("Sales").cast("long").alias("TotalSales"),
        F.count("OrderID").cast("long").alias("TotalOrders"),
        F.sum("Quantity").cast("long").alias("TotalQuantities"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("OrderMonth").parquet(table))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def read_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    names = ["OrderMonth", *MONTHLY_TOTALS]
    schema = T.StructType([T.StructField("OrderMonth", T.DateType()), *[T.StructField(n, T.LongType()) for n in MONTHLY_TOTALS]])
    try:
        return spark.read.schema(schema).parquet(_paths(root)[0]).select(names)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def orders_stream_monthly_summary(spark: SparkSession, tables_dir: str, root: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``shop_orders`` into a maintained monthly summary table."""
    root = root or session.fresh_dir(spark, "orders_stream_monthly_summary")
    stream = table_stream(spark, tables_dir, "shop_orders", max_files_per_trigger=max_files_per_trigger)
    start_monthly_summary(stream, root).awaitTermination()
    return read_monthly_summary(spark, root)


# ---------------------------------------------------------------------------
# newest version per order

def start_latest_versions(stream: DataFrame, root: str, *, available_now: bool = True,
                          interval: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of versions into the table keyed by OrderID.

    Each micro-batch stores the load of its own number, so one replayed after a
    failure leaves the same table.
    """
    table, checkpoint = _paths(root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert_latest(batch.sparkSession, table, batch, "OrderID", "CreationTime", load=batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, available_now, interval).start()


def archive_stream_upsert_latest(spark: SparkSession, tables_dir: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``shop_orders_archive`` into a newest-version-per-order table."""
    root = root or session.fresh_dir(spark, "archive_stream_upsert_latest")
    stream = table_stream(spark, tables_dir, "shop_orders_archive", max_files_per_trigger=max_files_per_trigger)
    start_latest_versions(stream, root).awaitTermination()
    current = keyed.read_table(spark, _paths(root)[0], tables.ORDERS_SCHEMA)
    if current is None:
        return spark.createDataFrame([], tables.ORDERS_SCHEMA)
    return current.select(*tables.ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# retail cleaning

def start_clean_retail(stream: DataFrame, root: str, *, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """The batch cleaning steps on a stream.  ``dropDuplicates`` keeps every
    distinct row seen so far in the state store, so a copy arriving in a later
    micro-batch is dropped; the file sink appends exactly once."""
    table, checkpoint = _paths(root)
    rows = cleaning.comparable(cleaning.complete_rows(stream),
                               cleaning.WHOLE_NUMBER_COLUMNS + cleaning.AMOUNT_COLUMNS)
    out = cleaning.rename(cleaning.cast_types(rows.dropDuplicates()))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def retail_stream_clean(spark: SparkSession, tables_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``retail_raw`` through the cleaning and return the stored rows."""
    root = root or session.fresh_dir(spark, "retail_stream_clean")
    stream = table_stream(spark, tables_dir, "retail_raw", max_files_per_trigger=max_files_per_trigger)
    start_clean_retail(stream, root).awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).parquet(_paths(root)[0])


# ---------------------------------------------------------------------------
# watermarked daily sales

DAILY_DELAY = "7 days"


def start_daily_sales(stream: DataFrame, root: str, *, delay: str = DAILY_DELAY, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Sales per day of CreationTime.  A day is closed and written once the
    watermark (latest CreationTime seen minus ``delay``) passes its end;
    orders arriving for a closed day are dropped."""
    table, checkpoint = _paths(root)
    # Event time must be an instant: read the zone-free CreationTime as UTC,
    # so day windows (aligned to UTC midnight) are its calendar days.
    events = stream.withColumn("__event", F.timestamp_seconds(seconds_since_epoch("CreationTime")))
    daily = (events.withWatermark("__event", delay)
             .groupBy(F.window("__event", "1 day").alias("day"))
             .agg(F.sum("Sales").cast("long").alias("TotalSales"), F.count(F.lit(1)).cast("long").alias("Orders"))
             .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
                     .alias("Day"), "TotalSales", "Orders"))
    writer = (daily.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def orders_stream_watermarked_daily_sales(spark: SparkSession, tables_dir: str, root: str | None = None,
                                          max_files_per_trigger: int | None = None,
                                          delay: str = DAILY_DELAY) -> DataFrame:
    """Stream ``shop_orders`` into closed daily sales and return them."""
    root = root or session.fresh_dir(spark, "orders_stream_watermarked_daily_sales")
    stream = table_stream(spark, tables_dir, "shop_orders", max_files_per_trigger=max_files_per_trigger)
    start_daily_sales(stream, root, delay=delay).awaitTermination()
    return spark.read.schema(DAILY_SCHEMA).parquet(_paths(root)[0])


# ---------------------------------------------------------------------------
# orders with their later versions

# Rows arrive up to two months after their CreationTime.
ARRIVAL_DELAY = "63 days"
LATER_SCHEMA = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("OrderTime", T.TimestampNTZType()), T.StructField("OrderStatus", T.StringType()),
    T.StructField("Sales", T.IntegerType()),
    T.StructField("VersionTime", T.TimestampNTZType()), T.StructField("VersionStatus", T.StringType()),
    T.StructField("VersionSales", T.IntegerType()),
])


def start_later_versions(orders: DataFrame, versions: DataFrame, root: str, *, within: str = "720 hours",
                         delay: str = ARRIVAL_DELAY, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every pair of an order and a version of it created later, by at most ``within``.

    Either side can arrive first.  A row waits in the state store until the
    watermarks (latest time seen minus ``delay``) show that nothing can match it
    any more.  Copies of a version count once.
    """
    table, checkpoint = _paths(root)
    instant = F.timestamp_micros(micros_since_epoch("CreationTime"))
    left = orders.select("OrderID", F.col("CreationTime").alias("OrderTime"), "OrderStatus", "Sales",
                         instant.alias("__ordered")).withWatermark("__ordered", delay)
    right = versions.select(
        F.col("OrderID").alias("__id"), F.col("CreationTime").alias("VersionTime"), F.col("OrderStatus").alias("VersionStatus"),
        F.col("Sales").alias("VersionSales"), instant.alias("__changed")).withWatermark("__changed", delay)
    right = right.dropDuplicates(["__id", "__changed"])
    pairs = left.join(right, F.expr(f"OrderID = __id AND __changed > __ordered AND __changed <= __ordered + INTERVAL {within}"))
    writer = (pairs.select(*LATER_SCHEMA.names).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def orders_stream_later_versions(spark: SparkSession, tables_dir: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``shop_orders_feed`` and ``shop_orders_archive`` into pairs of an order and a version of the next 30 days."""
    root = root or session.fresh_dir(spark, "orders_stream_later_versions")
    streams = [table_stream(spark, tables_dir, name, max_files_per_trigger=max_files_per_trigger)
               for name in ("shop_orders_feed", "shop_orders_archive")]
    start_later_versions(*streams, root).awaitTermination()
    return spark.read.schema(LATER_SCHEMA).parquet(_paths(root)[0])
