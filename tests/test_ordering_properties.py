"""Property test: for random tables, sort orders and bucket sizes, the bucketed
row numbers, neighbours and value ranks equal Spark's single-partition windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import ordering, ranking
from tillroll.operators.ordering import SortKey

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "é", "a b"]))
rows = st.lists(st.tuples(values, texts, values), min_size=0, max_size=60)
key = st.tuples(st.sampled_from(["v", "t", "w"]), st.booleans(), st.one_of(st.none(), st.booleans()))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, spec=st.lists(key, min_size=1, max_size=2, unique_by=lambda k: k[0]),
       per_bucket=st.integers(min_value=1, max_value=9))
def test_bucketed_orderings_match_native_windows(spark, data, spec, per_bucket):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(data)], "id long, v int, t string, w int")
    keys = [SortKey(c, d, n) for c, d, n in spec] + [SortKey("id")]
    native_order = [k.order() for k in keys]

    got, n = ordering.with_row_number(df, keys, "rn", rows_per_bucket=per_bucket)
    assert n == len(data)
    native = df.withColumn("rn2", F.row_number().over(Window.orderBy(*native_order)))
    joined = got.join(native.select("id", "rn2"), "id")
    assert joined.where(F.col("rn") != F.col("rn2")).count() == 0

    group = [keys[0].column]
    lead = ordering.with_neighbours(df, keys, {"w": "nw"}, direction="next", group=group, rows_per_bucket=per_bucket)
    lag = ordering.with_neighbours(df, keys, {"w": "pw"}, direction="previous", rows_per_bucket=per_bucket)
    wg = Window.partitionBy(*group).orderBy(*native_order)
    expected = df.select("id", F.lead("w").over(wg).alias("nw2"), F.lag("w").over(Window.orderBy(*native_order))
                         .alias("pw2"))
    both = lead.select("id", "nw").join(lag.select("id", "pw"), "id").join(expected, "id")
    assert both.where(~F.col("nw").eqNullSafe(F.col("nw2")) | ~F.col("pw").eqNullSafe(F.col("pw2"))).count() == 0

    first = keys[0]
    ranked = ranking.value_ranks(df, first.column, descending=first.descending, nulls_first=first.nulls_first,
                                 rank="r", dense_rank="d", rows_per_bucket=per_bucket)
    wr = Window.orderBy(first.order())
    exp = df.select("id", F.rank().over(wr).alias("r2"), F.dense_rank().over(wr).alias("d2"))
    cmp = ranked.join(exp, "id")
    assert cmp.where((F.col("r") != F.col("r2")) | (F.col("d") != F.col("d2"))).count() == 0
