"""How customers buy: groups of similar customers, and who will order again.

Both start from the same measures, one aggregation of the orders up to a date.
Models are trained with Spark ML on the distributed measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.sources import tables

MEASURES = ["DaysSinceLast", "DaysSinceFirst", "Orders", "Orders90", "Orders365", "MeanSales"]
HORIZON = 90  # days ahead
TRAINING_PERIODS = 4


def buying_measures(orders: DataFrame, as_of: Column) -> DataFrame:
    """``CustomerID`` and ``MEASURES`` from the orders up to the date ``as_of``."""
    known = orders.where(F.col("CustomerID").isNotNull() & (F.col("OrderDate") <= as_of))
    age = F.datediff(as_of, F.col("OrderDate"))
    return known.groupBy("CustomerID").agg(
        F.min(age).alias("DaysSinceLast"), F.max(age).alias("DaysSinceFirst"), F.count(F.lit(1)).alias("Orders"),
        F.count_if(age < 90).alias("Orders90"), F.count_if(age < 365).alias("Orders365"),
        F.coalesce(F.avg("Sales"), F.lit(0.0)).alias("MeanSales"))


def vectors(measures: DataFrame) -> DataFrame:
    """``measures`` with the logarithms that models compare, so that the busiest customers don't outweigh all others."""
    return measures.withColumns({f"log{m}": F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) for m in MEASURES})


def fit_groups(measures: DataFrame, groups: int = 5, seed: int = 7) -> PipelineModel:
    """A model that puts customers into ``groups`` groups of similar measures; ``save`` keeps it for later use."""
    steps = [VectorAssembler(inputCols=[f"log{m}" for m in MEASURES], outputCol="measured"),
             StandardScaler(inputCol="measured", outputCol="scaled", withMean=True),
             KMeans(featuresCol="scaled", predictionCol="BehaviourGroup", k=groups, seed=seed)]
    return Pipeline(stages=steps).fit(vectors(measures))


def assign_groups(model: PipelineModel, measures: DataFrame) -> DataFrame:
    """``CustomerID``, its ``BehaviourGroup`` and the measures it follows from."""
    return model.transform(vectors(measures)).select("CustomerID", "BehaviourGroup", *MEASURES)


def customer_behaviour_groups(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Ordering customers in groups of similar recency, frequency and order value."""
    orders = tables.orders(spark, tables_dir)
    measures = session.materialize(buying_measures(orders, orders.select(F.max("OrderDate")).scalar()))
    if measures.isEmpty():
        return measures.select("CustomerID", F.lit(0).alias("BehaviourGroup"), *MEASURES)
    return assign_groups(fit_groups(measures, groups), measures)


def customer_reorder_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each customer orders again in the 90 days after the last date with 90 days of orders to come.

    The model learns from earlier dates whether customers ordered in the 90
    days after them; it never sees orders after the date it predicts from.
    """
    orders = tables.orders(spark, tables_dir).select("CustomerID", "OrderDate", "Sales")
    last = orders.agg(F.max("OrderDate")).first()[0]
    cut_off = F.date_sub(F.lit(last).cast("date"), HORIZON)
    known = orders.where(F.col("OrderDate") <= cut_off)

    def examples(periods_back: int) -> DataFrame:
        as_of = F.date_sub(cut_off, HORIZON * periods_back)
        after = known.where((F.col("OrderDate") > as_of) & (F.col("OrderDate") <= F.date_add(as_of, HORIZON)))
        again = after.select("CustomerID").distinct().withColumn("Again", F.lit(1.0))
        return buying_measures(known, as_of).join(again, "CustomerID", "left").na.fill(0.0, ["Again"])

    trained_on = session.materialize(reduce(DataFrame.unionByName, [examples(n) for n in range(1, TRAINING_PERIODS + 1)]))
    customers = buying_measures(known, cut_off)
    if trained_on.isEmpty():
        return customers.select("CustomerID", F.lit(0.5).alias("ReorderProbability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log{m}" for m in MEASURES], outputCol="measured"),
        LogisticRegression(featuresCol="measured", labelCol="Again", regParam=0.001)]).fit(vectors(trained_on))
    scored = model.transform(vectors(customers))
    return scored.select("CustomerID", vector_to_array("probability")[1].alias("ReorderProbability"))
