"""Declared schemas of the raw feeds, bronze tables and silver tables.

Raw feeds are JSON Lines records. Every field is declared nullable: the
landing zone promises nothing. Status event times are epoch milliseconds and
arrive both as integers and in exponent form, so the field is a double; a
64-bit integer field would silently read the exponent form as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Courier records as emitted by the operational database.
DRIVER_RAW = StructType(
    [
        StructField("country", StringType()),
        StructField("date_birth", StringType()),
        StructField("city", StringType()),
        StructField("vehicle_year", LongType()),
        StructField("phone_number", StringType()),
        StructField("license_number", StringType()),
        StructField("vehicle_make", StringType()),
        StructField("uuid", StringType()),
        StructField("vehicle_model", StringType()),
        StructField("driver_id", LongType()),
        StructField("last_name", StringType()),
        StructField("first_name", StringType()),
        StructField("vehicle_type", StringType()),
        StructField("dt_current_timestamp", StringType()),
    ]
)

# Order records as emitted on the message bus.
ORDER_RAW = StructType(
    [
        StructField("rating_key", StringType()),
        StructField("restaurant_key", StringType()),
        StructField("order_id", StringType()),
        StructField("driver_key", StringType()),
        StructField("order_date", StringType()),
        StructField("user_key", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_key", StringType()),
        StructField("dt_current_timestamp", StringType()),
    ]
)

STATUS_STRUCT = StructType(
    [
        StructField("status_name", StringType()),
        StructField("timestamp", DoubleType()),
    ]
)

# Order-status events as emitted on the message bus (nested status record).
STATUS_RAW = StructType(
    [
        StructField("status_id", LongType()),
        StructField("order_identifier", StringType()),
        StructField("status", STATUS_STRUCT),
        StructField("dt_current_timestamp", StringType()),
    ]
)

# Bronze status: the nested record flattened, audit columns appended.
STATUS_FLAT_COLUMNS = [
    "status_id",
    "order_identifier",
    "status_status_name",
    "status_timestamp",
    "dt_current_timestamp",
]

AUDIT_COLUMNS = {
    "load_dts": TimestampType(),
    "record_source": StringType(),
    "ingest_method": StringType(),
}

# Labels that identify each source system in the audit and lineage columns.
DRIVER_SOURCE = "postgres.drivers"
ORDER_SOURCE = "kafka.orders"
STATUS_SOURCE = "kafka.status"
ORDER_METHOD = "shortcut"
STATUS_METHOD = "pipeline"

DRIVERS_DATA_SOURCE = "postgres_drivers"
ORDERS_DATA_SOURCE = "kafka_orders"
STATUS_DATA_SOURCE = "kafka_status"

BRONZE_DRIVER_COLUMNS = [f.name for f in DRIVER_RAW.fields] + ["load_dts", "record_source"]
BRONZE_ORDER_COLUMNS = [f.name for f in ORDER_RAW.fields] + [
    "load_dts",
    "record_source",
    "ingest_method",
]
BRONZE_STATUS_COLUMNS = STATUS_FLAT_COLUMNS + ["load_dts", "record_source", "ingest_method"]

SILVER_TAIL = [
    "is_valid",
    "quality_score",
    "data_source",
    "created_at",
    "updated_at",
    "silver_load_timestamp",
    "record_hash",
]

SILVER_DRIVER_COLUMNS = [
    "driver_id",
    "full_name",
    "first_name",
    "last_name",
    "phone_number",
    "vehicle_type",
    "vehicle_category",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year",
    "vehicle_age_years",
    "experience_level",
    "city",
    "country",
    "license_number",
    "driver_profile_completeness",
] + SILVER_TAIL

SILVER_ORDER_COLUMNS = [
    "order_id",
    "driver_id",
    "user_key",
    "restaurant_key",
    "payment_key",
    "rating_key",
    "total_amount",
    "order_datetime",
    "order_date",
    "order_hour",
    "order_day_of_week",
    "order_month",
    "order_year",
    "is_weekend",
    "time_period",
    "delivery_urgency",
    "order_value_category",
    "order_size_category",
] + SILVER_TAIL

SILVER_STATUS_COLUMNS = [
    "status_id",
    "order_id",
    "status_name",
    "status_datetime",
    "status_date",
    "status_hour",
    "status_day_of_week",
    "status_category",
    "status_priority",
    "is_business_hours",
] + SILVER_TAIL
