"""A model of the minutes left until delivery, at every status event of an order.

Each stage has its own usual time left, which shrinks with the time the order has already
taken and moves with the hour of the day. A linear regression with Huber loss learns this,
so that orders with stray event times count for little. All features are known at the
moment of the event.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions import clock
from dispatchlake.functions.common import seconds_between

CUTOFF = "2025-05-01 00:00:00"
#: Longest time on its way, in minutes, that an order's age is told apart by.
OLDEST = 240.0


def delivery_examples(status: DataFrame) -> DataFrame:
    """The first event of each stage of every delivered order that came before its delivery.

    ``status`` are silver events; invalid ones are left out, and repeated ones change nothing.
    """
    at = F.col("status_datetime")
    stages = status.where("is_valid").groupBy("order_id", "status_name").agg(F.min(at).alias("status_datetime"))
    # An order has one row per stage here, so that its rows meet in one shuffle.
    order = Window.partitionBy("order_id")
    delivered_at = F.min(F.when(F.col("status_name") == "Delivered", at)).over(order)
    timed = stages.where("order_id IS NOT NULL").withColumns({"delivered_at": delivered_at, "first_at": F.min(at).over(order)})
    examples = timed.where(at < F.col("delivered_at"))
    return examples.select(
        "order_id", "status_name", "status_datetime", "delivered_at",
        (seconds_between(at, F.col("delivered_at")) / 60).alias("actual_minutes"),
        F.least(seconds_between(F.col("first_at"), at) / 60, F.lit(OLDEST)).alias("age_minutes"),
        F.hour(at).cast("string").alias("hour"),
    )


def train_delivery_eta(examples: DataFrame, model_folder: str, cutoff: clock.TimeLike = CUTOFF) -> PipelineModel:
    """Learn from orders delivered before the cutoff, and save the model for later runs."""
    known = examples.where(F.col("delivered_at") < clock.as_timestamp(cutoff))
    if known.isEmpty():
        raise ValueError("no order was delivered before the cutoff, so there is nothing to learn from")
    names = {"status_name": "stage", "hour": "part_of_day"}
    numbers = StringIndexer(inputCols=list(names), outputCols=[f"{n}_number" for n in names.values()], handleInvalid="keep")
    flags = OneHotEncoder(inputCols=numbers.getOutputCols(), outputCols=list(names.values()), dropLast=False)
    by_stage = Interaction(inputCols=["stage", "age_minutes"], outputCol="age_by_stage")
    features = VectorAssembler(inputCols=[*names.values(), "age_by_stage"], outputCol="features")
    regression = LinearRegression(
        featuresCol="features", labelCol="actual_minutes", predictionCol="minutes", loss="huber", regParam=0.01, maxIter=60
    )
    model = Pipeline(stages=[numbers, flags, by_stage, features, regression]).fit(known)
    model.write().save(model_folder)
    return model


def predict_minutes(examples: DataFrame, model_folder: str) -> DataFrame:
    """Each example with the minutes left that a saved model predicts, 0 at least."""
    predicted = PipelineModel.load(model_folder).transform(examples)
    return predicted.select(
        "order_id", "status_name", "status_datetime", "actual_minutes", F.greatest("minutes", F.lit(0.0)).alias("predicted_minutes")
    )
