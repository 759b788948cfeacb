"""Planted customer groups are found again, and customers who order again get higher chances."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillroll.plans import behaviour
from tillroll.sources import tables


def test_planted_groups_and_stored_model(spark, tmp_path):
    # Made-up customers: often and cheap, rarely and dear, and long gone.
    rows = []
    for c in range(150):
        kind, day = c % 3, dt.date(2024, 1, 1)
        gaps, sales = [(3, 10), (90, 2000), (200, 50)][kind]
        for i in range([60, 5, 2][kind]):
            rows.append((c, day - dt.timedelta(i * gaps + c % 5 + (400 if kind == 2 else 0)), sales + c % 7))
    orders = spark.createDataFrame(rows, "CustomerID long, OrderDate date, Sales int")
    measures = behaviour.buying_measures(orders, F.lit("2024-01-01").cast("date"))
    model = behaviour.fit_groups(measures, 3)
    found = {r.CustomerID: r.BehaviourGroup for r in behaviour.assign_groups(model, measures).collect()}
    assert sorted(Counter((c % 3, g) for c, g in found.items()).values()) == [50, 50, 50]
    assert len(set(found.values())) == 3
    model.save(str(tmp_path / "groups"))
    again = behaviour.assign_groups(PipelineModel.load(str(tmp_path / "groups")), measures)
    assert {r.CustomerID: r.BehaviourGroup for r in again.collect()} == found


def test_customers_who_order_again_get_higher_chances(spark, sf001, tmp_path):
    found = behaviour.customer_reorder_prediction(spark, sf001).toPandas()
    path = os.path.join(sf001, "shop_orders.parquet")
    con = duckdb.connect()
    con.register("found", found)
    right, pairs, rows, wanted = con.execute(f"""
        WITH o AS (SELECT *, max(OrderDate) OVER () - 90 AS cut FROM '{path}' WHERE CustomerID IS NOT NULL),
        c AS (SELECT CustomerID, max(OrderDate) > any_value(cut) AS again FROM o GROUP BY ALL HAVING min(OrderDate) <= any_value(cut)),
        s AS (SELECT again, ReorderProbability AS p FROM c JOIN found USING (CustomerID))
        SELECT sum(CASE WHEN a.p > b.p THEN 1 WHEN a.p = b.p THEN 0.5 ELSE 0 END), count(*),
               (SELECT count(*) FROM found), (SELECT count(*) FROM c) FROM s a, s b WHERE a.again AND NOT b.again""").fetchall()[0]
    assert rows == wanted == found.CustomerID.nunique() and found.ReorderProbability.between(0, 1).all()
    print(f"ordered pairs: {float(right) / pairs:.3f}")
    assert float(right) / pairs >= 0.57

    # Orders after the date predicted from change nothing, as long as the latest date stays.
    orders = tables.orders(spark, sf001)
    last = orders.agg(F.max("OrderDate")).first()[0]
    kept = orders.where((F.col("OrderDate") <= F.date_sub(F.lit(last), 90)) | (F.col("OrderDate") == last))
    kept.write.parquet(str(tmp_path / "shop_orders.parquet"))
    other = behaviour.customer_reorder_prediction(spark, str(tmp_path)).toPandas()
    both = found.merge(other, on="CustomerID")
    assert len(both) == len(found) and (both.ReorderProbability_x - both.ReorderProbability_y).abs().max() < 1e-6


def test_tables_without_history(spark, tmp_path):
    spark.createDataFrame([], tables.ORDERS_SCHEMA).write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert behaviour.customer_reorder_prediction(spark, str(tmp_path)).count() == 0
    assert behaviour.customer_behaviour_groups(spark, str(tmp_path)).count() == 0
