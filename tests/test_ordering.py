"""The distributed orderings equal Spark's single-partition windows.

Buckets are forced small so that every test crosses many bucket edges; the
inputs include NULL keys, ties and one key value holding a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import ordering, ranking, versions
from tillroll.operators.ordering import sort_keys


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            group, value = 42, 500  # one hot group and value: a third of all rows
        else:
            group = rnd.choice([None, 1, 2, 3, 4, 5])
            value = rnd.choice([None, 10, 20, 20, 30, rnd.randint(0, 1000)])
        day = None if i % 97 == 0 else rnd.randint(0, 60)
        rows.append((i, group, value, day, rnd.choice(["a", "b", None, "a'b", "c\\d"])))
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("grp", T.LongType()),
        T.StructField("val", T.IntegerType()), T.StructField("day", T.IntegerType()),
        T.StructField("txt", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema).withColumn("d", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))


def _mismatches(df, expected, key, got_col, exp_col):
    joined = df.join(expected.select(key, exp_col), key)
    assert joined.count() == expected.count()
    return joined.where(~F.col(got_col).eqNullSafe(F.col(exp_col))).count()


@pytest.mark.parametrize("spec", [
    ["val desc", "id"],
    ["val asc nulls last", "id desc"],
    ["txt", "d desc nulls first", "id"],
    ["grp", "val", "id"],
])
def test_row_number(skewed, spec):
    got, n = ordering.with_row_number(skewed, sort_keys(*spec), "rn", rows_per_bucket=97)
    assert n == 3000
    native = skewed.withColumn("rn2", F.row_number().over(Window.orderBy(*[k.order() for k in sort_keys(*spec)])))
    assert _mismatches(got, native, "id", "rn", "rn2") == 0


def test_running_sum_of_weights(skewed):
    weighted = skewed.withColumn("w", F.coalesce(F.col("val"), F.lit(0)))
    keys = sort_keys("grp", "d", "id")
    got, totals = ordering.with_running_sums(weighted, keys, {"run": "w"}, rows_per_bucket=113)
    w = Window.orderBy(*[k.order() for k in keys]).rowsBetween(Window.unboundedPreceding, 0)
    native = weighted.withColumn("run2", F.sum("w").over(w))
    assert _mismatches(got, native, "id", "run", "run2") == 0
    assert totals["run"] == weighted.agg(F.sum("w")).collect()[0][0]


@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbours_within_groups(skewed, direction):
    keys = sort_keys("grp", "d", "id")
    got = ordering.with_neighbours(skewed, keys, {"val": "nv", "d": "nd"}, direction=direction, group=["grp"],
                                   rows_per_bucket=89)
    w = Window.partitionBy("grp").orderBy("d", "id")
    shift = F.lead if direction == "next" else F.lag
    native = skewed.withColumn("nv2", shift("val").over(w)).withColumn("nd2", shift("d").over(w))
    assert _mismatches(got, native, "id", "nv", "nv2") == 0
    assert _mismatches(got, native, "id", "nd", "nd2") == 0


def test_neighbours_over_whole_table_report_existence(skewed):
    keys = sort_keys("val desc nulls first", "id")
    got = ordering.with_neighbours(skewed, keys, {"val": "nv"}, direction="next", exists="has", rows_per_bucket=101)
    assert got.where(~F.col("has")).count() == 1
    native = skewed.withColumn("nv2", F.lead("val").over(Window.orderBy(*[k.order() for k in keys])))
    assert _mismatches(got, native, "id", "nv", "nv2") == 0


@pytest.mark.parametrize("descending,nulls_first", [(True, None), (False, False), (False, None)])
def test_value_ranks(skewed, descending, nulls_first):
    got = ranking.value_ranks(skewed, "val", descending=descending, nulls_first=nulls_first,
                              rank="r", dense_rank="dr", cume_dist="cd", rows_per_bucket=7)
    order = ordering.SortKey("val", descending, nulls_first).order()
    w = Window.orderBy(order)
    native = skewed.select("id", F.rank().over(w).alias("r2"), F.dense_rank().over(w).alias("dr2"),
                           F.cume_dist().over(w).alias("cd2"))
    assert _mismatches(got, native, "id", "r", "r2") == 0
    assert _mismatches(got, native, "id", "dr", "dr2") == 0
    joined = got.join(native, "id")
    assert joined.where(F.abs(F.col("cd") - F.col("cd2")) > 1e-12).count() == 0


def test_ntile_formula(spark):
    for n in [1, 2, 3, 4, 7, 10]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "rn")
        got = df.select("rn", ordering.ntile_of(F.col("rn"), n, 3).alias("t"))
        native = df.select("rn", F.ntile(3).over(Window.orderBy("rn")).alias("t2"))
        assert got.join(native, "rn").where(F.col("t") != F.col("t2")).count() == 0


def test_first_per_group(skewed):
    keys = sort_keys("val desc nulls last", "id")
    got = ranking.first_per_group(skewed, ["grp"], keys, ["grp", "id", "val"])
    w = Window.partitionBy("grp").orderBy(*[k.order() for k in keys])
    native = skewed.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("grp", F.col("id").alias("id2"))
    joined = got.join(native, got["grp"].eqNullSafe(native["grp"]))
    assert joined.count() == native.count()
    assert joined.where(F.col("id") != F.col("id2")).count() == 0


def test_no_single_partition_window_when_bucketed(skewed, capsys):
    got, _ = ordering.with_row_number(skewed, sort_keys("val desc", "id"), "rn", rows_per_bucket=97)
    got.explain()
    plan = capsys.readouterr().out
    assert "SinglePartition" not in plan and "Scan" in plan


def test_row_number_over_timestamps_decimals_and_doubles(spark):
    rows = []
    for i in range(400):
        ts = None if i % 37 == 0 else dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=i % 50, microseconds=i * 7)
        dec = None if i % 41 == 0 else decimal.Decimal(i % 13) / decimal.Decimal(7)
        dbl = [float("nan"), float("inf"), -0.0, 0.0, -1.5, None][i % 6] if i % 5 == 0 else float(i % 9)
        rows.append((i, ts, dec, dbl))
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, dec decimal(20,6), dbl double")
    for spec in (["ts desc", "id"], ["dec", "dbl desc", "id"], ["dbl asc nulls last", "ts", "id desc"]):
        keys = sort_keys(*spec)
        got, _ = ordering.with_row_number(df, keys, "rn", rows_per_bucket=11)
        native = df.withColumn("rn2", F.row_number().over(Window.orderBy(*[k.order() for k in keys])))
        assert _mismatches(got, native, "id", "rn", "rn2") == 0, spec


@pytest.mark.parametrize("spec", [["grp", "d", "id"], ["grp desc", "val desc", "id"], ["txt", "id desc"]])
def test_running_sums_restart_per_group(skewed, spec):
    keys = sort_keys(*spec)
    group = [keys[0].column]
    weighted = skewed.withColumn("w", F.coalesce(F.col("val"), F.lit(1)))
    got, _ = ordering.with_running_sums(weighted, keys, {"run": "w", "rn": None}, group=group, rows_per_bucket=53)
    w = (Window.partitionBy(*group).orderBy(*[k.order() for k in keys])
         .rowsBetween(Window.unboundedPreceding, 0))
    native = weighted.withColumn("run2", F.sum("w").over(w)).withColumn("rn2", F.row_number().over(w))
    assert _mismatches(got, native, "id", "run", "run2") == 0
    assert _mismatches(got, native, "id", "rn", "rn2") == 0


def test_numbered_versions_with_many_versions_and_copies(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 37)
    monkeypatch.setattr(versions, "COPY_CHUNK", 5)
    rows = []
    for v in range(120):  # one key with many versions, some copied many times
        rows += [(1, v, f"s{v % 3}")] * (1 + (v % 4 == 0) * 11)
    rows += [(2, 0, "a"), (2, 1, "b"), (3, 5, None), (3, 5, None), (None, 1, "x")]
    df = spark.createDataFrame(rows, "k long, ver int, s string")
    got = versions.numbered_versions(df, "k", "ver", "rn")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(F.col("ver").desc())))
    g = sorted((r["k"] or -1, r["ver"], r["s"] or "", r["rn"]) for r in got.collect())
    e = sorted((r["k"] or -1, r["ver"], r["s"] or "", r["rn"]) for r in expected.collect())
    assert g == e


def test_top_n_per_group_limits_before_the_shuffle(skewed, capsys):
    keys = sort_keys("val desc nulls last", "id")
    got = ranking.top_n_per_group(skewed, ["grp"], keys, 3, "pos")
    got.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out
    by_group = {}
    for r in skewed.select("grp", "val", "id").collect():
        by_group.setdefault(r["grp"], []).append((r["val"] is None, -(r["val"] or 0), r["id"]))
    expected = {(g, sorted(rows)[i][2], i + 1) for g, rows in by_group.items() for i in range(min(3, len(rows)))}
    assert {(r["grp"], r["id"], r["pos"]) for r in got.collect()} == expected


@pytest.mark.parametrize("descending", [True, False])
def test_value_ranks_within_groups(skewed, descending):
    got = ranking.value_ranks(skewed, "val", descending=descending, group=["grp"], rank="r", dense_rank="dr",
                              rows_per_bucket=5)
    w = Window.partitionBy("grp").orderBy(ordering.SortKey("val", descending).order())
    native = skewed.select("id", F.rank().over(w).alias("r2"), F.dense_rank().over(w).alias("dr2"))
    assert _mismatches(got, native, "id", "r", "r2") == 0
    assert _mismatches(got, native, "id", "dr", "dr2") == 0
