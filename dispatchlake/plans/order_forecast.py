"""A model of the number of orders in each hour, to plan couriers.

Orders in an hour are counts, so a Poisson regression fits them, with the hour of the day and
the day of the week as factors. Both are known for any future hour. The year before
the cutoff is reduced to one row per hour first, hours without orders included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions import clock

CUTOFF = "2025-05-01 00:00:00"
LEARNED_DAYS, FORECAST_DAYS = 365, 28


def orders_per_hour(orders: DataFrame, start: Column, days: int) -> DataFrame:
    """Distinct orders placed in each hour from ``start`` on, 0 where there are none."""
    last = start + F.make_dt_interval(F.lit(days)) - F.make_dt_interval(hours=F.lit(1))
    hours = orders.sparkSession.range(1).select(F.explode(F.sequence(start, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    placed = orders.where(F.col("order_datetime") >= start).where(F.col("order_datetime") < last + F.make_dt_interval(hours=F.lit(1)))
    counts = placed.groupBy(F.date_trunc("hour", "order_datetime").alias("hour_start")).agg(F.count_distinct("order_id").alias("actual_orders"))
    return hours.join(counts, "hour_start", "left").fillna(0, ["actual_orders"])


def _with_calendar(hours: DataFrame) -> DataFrame:
    return hours.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})


def train_order_forecast(orders: DataFrame, model_folder: str, cutoff: clock.TimeLike = CUTOFF) -> PipelineModel:
    """Learn from the orders of the year before the cutoff, and save the model for later runs."""
    start = clock.as_timestamp(cutoff) - F.make_dt_interval(F.lit(LEARNED_DAYS))
    known = _with_calendar(orders_per_hour(orders, start, LEARNED_DAYS)).checkpoint()
    if known.where("actual_orders > 0").isEmpty():
        raise ValueError("no order was placed in the year before the cutoff, so there is nothing to learn from")
    flags = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_flags", "weekday_flags"])
    features = VectorAssembler(inputCols=flags.getOutputCols(), outputCol="features")
    # The small penalty keeps hours of the day that never had an order finite.
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="actual_orders", predictionCol="predicted_orders", regParam=1e-4, maxIter=50
    )
    model = Pipeline(stages=[flags, features, regression]).fit(known)
    model.write().save(model_folder)
    return model


def forecast_orders(orders: DataFrame, model_folder: str, cutoff: clock.TimeLike = CUTOFF) -> DataFrame:
    """The hours of the four weeks from the cutoff on: orders placed, and orders a saved model predicts."""
    hours = _with_calendar(orders_per_hour(orders, clock.as_timestamp(cutoff), FORECAST_DAYS))
    return PipelineModel.load(model_folder).transform(hours).select("hour_start", "actual_orders", "predicted_orders").orderBy("hour_start")
