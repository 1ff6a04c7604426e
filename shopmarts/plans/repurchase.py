"""The chance that a customer orders again, learned from an earlier period.

The model is trained on customers as they were one horizon before the scoring date, since by
then it is known who came back. It is stored, and later runs can score with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 90
FEATURES = ["orders", "recent_orders", "since_last", "since_first", "activities", "recent_activities"]


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_features(orders: DataFrame, activities: DataFrame, at: dt.date, horizon: int = HORIZON) -> DataFrame:
    """What is known on the morning of ``at`` about each customer with an earlier completed order."""
    recent = F.lit(at - dt.timedelta(days=horizon))
    bought = (_completed(orders).where(F.col("order_date") < F.lit(at)).groupBy("customer_id").agg(
        F.log1p(F.count_distinct("order_id")).alias("orders"),
        F.log1p(F.count_distinct(F.when(F.col("order_date") >= recent, F.col("order_id")))).alias("recent_orders"),
        F.log1p(F.datediff(F.lit(at), F.max("order_date"))).alias("since_last"),
        F.log1p(F.datediff(F.lit(at), F.min("order_date"))).alias("since_first")))
    day = F.to_date("activity_timestamp")
    seen = (activities.where(day < F.lit(at)).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.log1p(F.count("*")).alias("activities"), F.log1p(F.count_if(day >= recent)).alias("recent_activities")))
    return (bought.join(seen, "customer_id", "left")
            .select("customer_id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURES)))


def train_repurchase_model(orders: DataFrame, activities: DataFrame, at: dt.date, path: str, horizon: int = HORIZON) -> None:
    """Learn from the ``horizon`` days before ``at`` who orders again, and store the model at ``path``."""
    start = at - dt.timedelta(days=horizon)
    known = customer_features(orders, activities, start, horizon)
    returned = (_completed(orders).where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(at)))
                .select("customer_id", F.lit(1.0).alias("label")).distinct())
    rows = known.join(returned, "customer_id", "left").fillna(0.0, ["label"])
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(regParam=0.001, maxIter=50)]
    Pipeline(stages=steps).fit(rows).write().overwrite().save(path)


def score_repurchase(orders: DataFrame, activities: DataFrame, at: dt.date, path: str, horizon: int = HORIZON) -> DataFrame:
    """(customer_id, score) from the model stored at ``path``: the probability of a completed
    order within ``horizon`` days from ``at`` on. Nothing dated ``at`` or later is used."""
    scored = PipelineModel.load(path).transform(customer_features(orders, activities, at, horizon))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))
