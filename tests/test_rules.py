"""Silver rules at their boundaries and on NULL (hand-written expected values)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dispatchlake.functions import common, couriers, events, orders
from dispatchlake.operators import silver


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()[0]


def test_person_names(spark):
    df = spark.createDataFrame(
        [(" ana DA luz ", "ÁVILA"), (None, "x"), ("", "")], "first string, last string"
    )
    names = couriers.person_names(F.col("first"), F.col("last"))
    rows = df.select(names["full_name"]).collect()
    assert [r[0] for r in rows] == ["Ana Da Luz Ávila", None, " "]


def test_vehicle_type(spark):
    cases = {"Cargo Bike": "Motorcycle", "motorcar": "Car", "cargo van": "Car", "motor": "Motorcycle",
             "e-scooter": "E-scooter", None: None, "Walk": "Walk"}
    for raw, want in cases.items():
        assert one(spark, couriers.vehicle_type, raw, "string") == want


def test_phone_format_and_digits(spark):
    assert one(spark, lambda c: couriers.format_phone(common.digits_only(c)), "(11) 98765-4321", "string") == "(11) 98765-4321"
    assert one(spark, lambda c: couriers.format_phone(common.digits_only(c)), "11987654321", "string") == "(11) 98765-4321"
    assert one(spark, lambda c: couriers.format_phone(common.digits_only(c)), "(11) 5555-4321", "string") == "1155554321"
    assert one(spark, common.digits_only, "n/a", "string") == ""


def test_driver_validity_and_score(spark):
    now = "2025-06-01 00:00:00"
    # Made-up courier records for the test: (id, first, last, phone, year).
    rows = [
        (1, "a", "b", "(11) 5555-4321", 2026),   # age -1 -> invalid, 90
        (2, "a", "b", "(11) 5555-4321", 2025),   # age 0 -> valid
        (3, "a", "b", "(11) 5555-4321", 1975),   # age 50 -> valid
        (4, "a", "b", "(11) 5555-4321", 1974),   # age 51 -> 80
        (5, "a", "b", "(11) 5555-4321", None),   # age NULL -> 90
        (6, "a", "b", None, 2020),               # phone NULL -> 70
        (7, "a", "b", "123456789", 1994),        # short phone, age 31 -> 80
        (8, "a", "b", "123456789", 1995),        # short phone, age 30 -> 90
    ]
    bronze = spark.createDataFrame(
        rows, "driver_id bigint, first_name string, last_name string, phone_number string, vehicle_year bigint"
    )
    for c in ["country", "date_birth", "city", "license_number", "vehicle_make", "uuid", "vehicle_model",
              "vehicle_type", "dt_current_timestamp"]:
        bronze = bronze.withColumn(c, F.lit(None).cast("string"))
    out = {r.driver_id: (r.is_valid, r.quality_score, r.experience_level)
           for r in silver.silver_drivers(bronze, now).collect()}
    assert out[1][:2] == (False, 90) and out[1][2] == "New Vehicle"
    assert out[2][:2] == (True, 100)
    assert out[3][:2] == (True, 100) and out[3][2] == "Veteran"
    assert out[4][:2] == (False, 80)
    assert out[5][:2] == (False, 90) and out[5][2] == "Veteran"
    assert out[6][:2] == (False, 70)
    assert out[7][:2] == (False, 80)
    assert out[8][:2] == (False, 90)


def test_money_and_bands(spark):
    assert one(spark, orders.money, 1.005, "double") == Decimal("1.01")
    assert one(spark, orders.money, 1e9, "double") is None
    for amount, want in [(0.0, "Low"), (20.0, "Low"), (20.01, "Medium"), (50.0, "Medium"), (50.01, "High"),
                         (100.0, "High"), (100.01, "Premium"), (None, "Premium")]:
        assert one(spark, lambda c: orders.value_category(orders.money(c)), amount, "double") == want
    for amount, want in [(30.0, "Small"), (30.01, "Medium"), (80.0, "Medium"), (80.01, "Large"), (None, "Large")]:
        assert one(spark, lambda c: orders.size_category(orders.money(c)), amount, "double") == want


def test_time_period(spark):
    for hour, want in [(5, "Night"), (23, "Night"), (None, "Night"), (6, "Morning"), (11, "Morning"),
                       (12, "Afternoon"), (17, "Afternoon"), (18, "Evening"), (22, "Evening")]:
        assert one(spark, orders.time_period, hour, "int") == want


def test_business_hours(spark):
    for text, want in [("2025-01-01 08:59:59", False), ("2025-01-01 19:00:00", False), (None, False),
                       ("2025-01-01 09:00:00", True), ("2025-01-01 18:59:59", True)]:
        assert one(spark, lambda c: events.is_business_hours(F.to_timestamp(c)), text, "string") is want


def test_status_rules(spark):
    name = lambda c: common.proper_case(c)
    assert one(spark, lambda c: events.status_category(name(c)), " out for delivery", "string") == "Delivery"
    assert one(spark, lambda c: events.status_priority(name(c)), "out for delivery", "string") == "Medium"
    assert one(spark, lambda c: events.status_category(name(c)), "Completed", "string") == "Final"
    assert one(spark, lambda c: events.status_priority(name(c)), "Completed", "string") == "Low"
    assert one(spark, lambda c: events.status_category(name(c)), None, "string") == "Unknown"
    assert one(spark, lambda c: name(c), "ready for pickup", "string") == "Ready For Pickup"


def test_minutes_crossed(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:59", "2025-01-01 10:01:01")], "a string, b string")
    got = df.select(common.minutes_crossed(F.to_timestamp("a"), F.to_timestamp("b"))).first()[0]
    assert got == 1


def test_epoch_ms(spark):
    assert one(spark, common.epoch_ms_to_timestamp, 1716164855431.9, "double") == dt.datetime(2024, 5, 20, 0, 27, 35, 431000)
    assert one(spark, common.epoch_ms_to_timestamp, 1e20, "double") is None
    assert one(spark, common.epoch_ms_to_timestamp, None, "double") is None
