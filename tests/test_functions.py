"""Column helpers on small hand-made rows, including NULLs and edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import (
    bands, coalesce_default, day_diff, full_name, int_div, month_name, month_start, percent_change,
    seconds_since_epoch, year_diff,
)


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3), (9_007_199_254_740_993, 1)],
                               "a long, b long")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    assert got == [3, -3, -3, None, None, 9_007_199_254_740_993]


def test_percent_change(spark):
    df = spark.createDataFrame([(90, 80), (35, 90), (10, 0), (None, 5), (5, None), (81, 80)], "c long, p long")
    got = [r[0] for r in df.select(percent_change("c", "p")).collect()]
    assert got == [12.5, -61.1, None, None, None, 1.3]


def test_full_name_keeps_the_space(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ben", None), (None, None), (" Ann", "Lee ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ben ", " ", " Ann Lee "]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(1970, 12, 31), dt.date(2023, 2, 14))], "b date, d date")
    row = df.select(year_diff("b", dt.date(2025, 1, 1)).alias("y"), day_diff("b", "d").alias("days"),
                    month_start("d").alias("m"), month_name("d").alias("name")).collect()[0]
    assert (row["y"], row["m"], row["name"]) == (55, dt.date(2023, 2, 1), "February")
    assert row["days"] == (dt.date(2023, 2, 14) - dt.date(1970, 12, 31)).days


def test_seconds_since_epoch_ignores_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 2, 0, 0, 1, 500000),)], "t timestamp_ntz")
    assert df.select(seconds_since_epoch("t")).collect()[0][0] == 86401.5


def test_bands_and_defaults(spark):
    df = spark.createDataFrame([(101,), (100,), (81,), (80,), (None,)], "v long")
    labels = [r[0] for r in df.select(bands("v", [(100, "High"), (80, "Medium")], "Low")).collect()]
    assert labels == ["High", "Medium", "Medium", "Low", "Low"]
    assert [r[0] for r in df.select(coalesce_default(F.col("v"), 0) + 10).collect()] == [111, 110, 91, 90, 10]
