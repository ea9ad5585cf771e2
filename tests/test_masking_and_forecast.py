"""Tokens in place of personal keys, and the forecast of orders per hour."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from dispatchlake.functions import masking
from dispatchlake.plans import maintenance, order_forecast, runs
from dispatchlake.plans.layers import layers
from dispatchlake.sources import tables


@pytest.mark.parametrize("secret", ["s", "clé ß", "long " * 30])
def test_tokens_are_keyed_hashes(spark, secret):
    keys = ["123.456.789-00", "", "é", None]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    found = [r[0] for r in df.select(masking.token(F.col("key"), "customer", secret)).collect()]
    assert found == [
        None if k is None else hmac.new(secret.encode(), f"customer:{k}".encode(), hashlib.sha256).hexdigest() for k in keys
    ]


def test_masked_tables_join_and_count_as_before(spark, data_dir):
    lay, warehouse = layers(spark, str(data_dir / "odd")), runs.run_database(spark, "masked_test")
    masked = maintenance.publish_masked(spark, lay.silver_orders_resolved, lay.silver_drivers, warehouse, "made up for the test")
    couriers = tables.read_table(spark, f"{warehouse}.masked_couriers")

    def sizes(df, *keys):
        return sorted((r["count"], *(r[k] is None for k in keys)) for r in df.groupBy(*keys).count().collect())

    silver = lay.silver_orders_resolved
    for key, token in (("user_key", "customer_token"), ("driver_id", "courier_token")):
        assert sizes(silver, key) == sizes(masked, token)
    assert masked.join(couriers, "courier_token").count() == silver.join(lay.silver_drivers, "driver_id").count() > 0
    assert masked.columns == [
        "order_id", "customer_token", "courier_token", "restaurant_key", "order_datetime", "total_amount", "is_valid"
    ]
    assert couriers.columns == ["courier_token", "vehicle_type", "city", "country"]


def test_forecast_is_as_good_as_the_mean_of_each_hour(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = runs.forecast_hourly_orders(spark, folder).collect()
    assert len({r.hour_start for r in rows}) == len(rows) == 672
    assert all(r.predicted_orders >= 0 for r in rows)
    orders = layers(spark, folder).silver_orders
    start = F.lit(order_forecast.CUTOFF).cast("timestamp")
    year = "order_datetime >= '2024-05-01' AND order_datetime < '2025-05-01' AND order_id IS NOT NULL"
    per_hour = orders.where(year).select("order_id", F.date_trunc("hour", "order_datetime").alias("at")).distinct()
    guess = {r.hour: r["count"] / 365 for r in per_hour.groupBy(F.hour("at").alias("hour")).count().collect()}
    placed = orders.where(F.col("order_datetime") >= start).select("order_id", F.date_trunc("hour", "order_datetime").alias("at")).distinct()
    actual = {r["at"]: r["count"] for r in placed.where("order_id IS NOT NULL").groupBy("at").count().collect()}
    assert all(r.actual_orders == actual.get(r.hour_start, 0) for r in rows) and sum(r.actual_orders for r in rows) > 0
    model = sum((r.predicted_orders - r.actual_orders) ** 2 for r in rows)
    plain = sum((guess.get(r.hour_start.hour, 0) - r.actual_orders) ** 2 for r in rows)
    assert model <= 1.1 * plain


def test_forecast_needs_past_orders(spark, data_dir, tmp_path):
    orders = layers(spark, str(data_dir / "sf0.001")).silver_orders
    with pytest.raises(ValueError, match="nothing to learn"):
        order_forecast.train_order_forecast(orders, str(tmp_path / "model"), "2020-01-01 00:00:00")
