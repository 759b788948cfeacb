"""Streaming jobs: results equal the batch reports, batch sizes do not matter,
and a stopped job resumes without losing or repeating rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag
from tillroll.plans import archive, orders, retail
from tillroll.sources import keyed, tables
from tillroll.streaming import jobs
from tillroll.streaming.sources import file_stream


def _split(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in one staging folder, in row order."""
    staged = os.path.join(folder, "staged")
    (df.withColumn("__part", (F.monotonically_increasing_id() % parts))
     .repartition(parts, "__part").drop("__part").write.mode("overwrite").parquet(staged))
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _feed(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_ingest_exactly_once_across_restart(spark, sf0001, work):
    o = tables.orders(spark, sf0001)
    files = _split(spark, o, work, 4)
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _feed(files[:2], source)
    jobs.start_ingest_orders(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1),
                             root).awaitTermination()
    _feed(files[2:], source)
    jobs.start_ingest_orders(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1),
                             root).awaitTermination()
    stored = spark.read.schema(tables.ORDERS_SCHEMA).parquet(os.path.join(root, "table"))
    assert_same_bag(stored.columns, stored.collect(), o.columns, o.collect(), "ingest")


def test_monthly_summary_stream_equals_batch(spark, odd, work):
    o = tables.orders(spark, odd)
    files = _split(spark, o, work, 5)
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _feed(files[:3], source)
    jobs.start_monthly_summary(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1),
                               root).awaitTermination()
    _feed(files[3:], source)
    jobs.start_monthly_summary(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=2),
                               root).awaitTermination()
    got = jobs.read_monthly_summary(spark, root)
    expected = orders.monthly_summary(spark, odd)
    assert_same_bag(got.columns, got.collect(), expected.columns, expected.collect(), "monthly stream")


def test_latest_versions_stream_equals_batch(spark, odd, work):
    a = tables.orders_archive(spark, odd)
    files = _split(spark, a, work, 6)
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _feed(list(reversed(files))[:3], source)
    jobs.start_latest_versions(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1),
                               root).awaitTermination()
    _feed(list(reversed(files))[3:], source)
    jobs.start_latest_versions(file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1),
                               root).awaitTermination()
    got = keyed.read_table(spark, os.path.join(root, "table"), tables.ORDERS_SCHEMA)
    expected = archive.archive_latest_versions(spark, odd)
    assert_same_bag(got.columns, got.collect(), expected.columns, expected.collect(), "upsert stream")


def test_retail_stream_equals_batch_cleaning(spark, odd, work):
    raw = tables.retail_raw(spark, odd)
    files = _split(spark, raw, work, 4)
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _feed(files[:1], source)
    jobs.start_clean_retail(file_stream(spark, source, tables.RETAIL_RAW_SCHEMA, max_files_per_trigger=1),
                            root).awaitTermination()
    _feed(files[1:], source)
    jobs.start_clean_retail(file_stream(spark, source, tables.RETAIL_RAW_SCHEMA, max_files_per_trigger=1),
                            root).awaitTermination()
    got = spark.read.schema(retail.CLEAN_SCHEMA).parquet(os.path.join(root, "table"))
    expected = retail.cleaned(spark, odd)
    assert_same_bag(got.columns, got.collect(), expected.columns, expected.collect(), "retail stream")


def test_every_closed_day_is_complete_when_all_arrive_at_once(spark, sf0001, work):
    o = tables.orders(spark, sf0001)
    all_at_once = jobs.orders_stream_watermarked_daily_sales(spark, sf0001, root=os.path.join(work, "one"))
    # One micro-batch: nothing is late, and every day before the final
    # watermark is closed with its full total.
    per_day = (o.groupBy(F.to_date("CreationTime").alias("Day"))
               .agg(F.sum("Sales").cast("long").alias("TotalSales"), F.count(F.lit(1)).cast("long").alias("Orders")))
    joined = all_at_once.join(per_day.withColumnsRenamed({"TotalSales": "T2", "Orders": "O2"}), "Day")
    assert joined.count() == all_at_once.count() > 0
    assert joined.where(~F.col("TotalSales").eqNullSafe(F.col("T2")) | (F.col("Orders") != F.col("O2"))).count() == 0


def _deliveries(spark, folder: str, work: str) -> str:
    """The order feed as one file per delivery, to be read in the order of delivery."""
    feed, source = tables.read_table(spark, folder, "shop_orders_feed"), os.path.join(work, "deliveries")
    os.makedirs(source)
    for (number,) in sorted(feed.select("ArrivalBatch").distinct().collect()):
        staged = os.path.join(work, f"delivery{number}")
        feed.where(F.col("ArrivalBatch") == number).drop("ArrivalBatch").coalesce(1).write.parquet(staged)
        (file,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
        target = os.path.join(source, f"{number:03d}.parquet")
        shutil.copy(os.path.join(staged, file), target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))  # streams read the oldest file first
    return source


def test_orders_of_closed_days_are_dropped_there_but_counted_in_their_month(spark, sf0001, work):
    source = _deliveries(spark, sf0001, work)
    stream = lambda: file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1)
    jobs.start_daily_sales(stream(), os.path.join(work, "days")).awaitTermination()
    jobs.start_monthly_summary(stream(), os.path.join(work, "months")).awaitTermination()

    arrived = spark.read.schema(tables.ORDERS_SCHEMA).parquet(source)
    per_day = dict(arrived.groupBy(F.to_date("CreationTime")).count().collect())
    closed = {r.Day: r.Orders for r in spark.read.schema(jobs.DAILY_SCHEMA).parquet(os.path.join(work, "days", "table")).collect()}
    late = sum(per_day[day] - n for day, n in closed.items())
    assert late > 0 and all(n <= per_day[day] for day, n in closed.items())
    assert sum(r.TotalOrders for r in jobs.read_monthly_summary(spark, os.path.join(work, "months")).collect()) == arrived.count()


def test_later_versions_across_restart_equal_a_join(spark, sf0001, work):
    versions = tables.orders_archive(spark, sf0001)
    files, source = _split(spark, versions, os.path.join(work, "v"), 3), os.path.join(work, "versions")
    orders_source = _deliveries(spark, sf0001, work)
    root = os.path.join(work, "out")
    for part in (files[:1], files[1:]):
        _feed(part, source)
        # Everything is given the time of the whole table, as files here are not in order of arrival.
        jobs.start_later_versions(
            file_stream(spark, orders_source, tables.ORDERS_SCHEMA, max_files_per_trigger=5),
            file_stream(spark, source, tables.ORDERS_SCHEMA, max_files_per_trigger=1), root, delay="2000 days").awaitTermination()
    got = spark.read.schema(jobs.LATER_SCHEMA).parquet(os.path.join(root, "table"))
    expected = jobs.orders_stream_later_versions(spark, sf0001)
    assert got.count() > 0
    assert_same_bag(got.columns, got.collect(), expected.columns, expected.collect(), "later versions")
