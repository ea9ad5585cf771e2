"""Bronze to silver: one silver row per bronze row, flagged and scored, never dropped.

Each builder is a single narrow projection over its bronze table, so Spark
runs it as scan -> project inside one whole-stage-codegen span, with no
shuffle. Column pruning reaches the scan when a report reads only a few silver
columns. The only exchange is in :func:`resolve_driver_key`, which needs the
courier table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions import clock, couriers, events, orders
from dispatchlake.functions.common import (
    clean_text,
    epoch_ms_to_timestamp,
    parse_timestamp,
    proper_case,
    weekday_name,
)


def _hash(*cols: Column) -> Column:
    """32-bit Murmur3 hash of the pipe-joined text of the columns (NULLs skipped)."""
    return F.hash(F.concat_ws("|", *[c.cast("string") for c in cols]))


def silver_drivers(bronze: DataFrame, now: clock.TimeLike = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean, validate, score and enrich bronze courier records.

    ``keep`` names bronze columns to carry along unchanged.
    """
    now_ts = clock.as_timestamp(now)
    names = couriers.person_names(F.col("first_name"), F.col("last_name"))
    staged = bronze.select(
        F.col("driver_id").try_cast("int").alias("driver_id"),
        names["full_name"].alias("full_name"),
        names["first_name"].alias("first_name"),
        names["last_name"].alias("last_name"),
        couriers.phone_digits(F.col("phone_number")).alias("_digits"),
        couriers.vehicle_type(F.col("vehicle_type")).alias("vehicle_type"),
        F.col("vehicle_make"),
        F.col("vehicle_model"),
        F.col("vehicle_year"),
        couriers.vehicle_age_years(F.col("vehicle_year"), now_ts).alias("vehicle_age_years"),
        proper_case(F.col("city")).alias("city"),
        F.upper(F.trim(F.col("country"))).alias("country"),
        F.col("license_number"),
        *{"dt_current_timestamp": None} | dict.fromkeys(keep),
    )
    digits, age = F.col("_digits"), F.col("vehicle_age_years")
    valid = couriers.is_valid(F.col("driver_id"), F.col("full_name"), digits, age)
    staged = staged.withColumns(
        {
            "phone_number": couriers.format_phone(digits),
            "vehicle_category": couriers.vehicle_category(F.col("vehicle_type")),
            "experience_level": couriers.experience_level(age),
            "is_valid": valid,
        }
    )
    valid = F.col("is_valid")
    staged = staged.withColumns(
        {
            "quality_score": couriers.quality_score(valid, digits, age),
            "driver_profile_completeness": couriers.profile_completeness(
                valid, digits, F.col("vehicle_make"), F.col("city")
            ),
            "data_source": F.lit(schemas.DRIVERS_DATA_SOURCE),
            "created_at": F.coalesce(parse_timestamp(F.col("dt_current_timestamp")), now_ts),
            "updated_at": now_ts,
            "silver_load_timestamp": now_ts,
            "record_hash": _hash(
                F.col("driver_id"), F.col("full_name"), F.col("phone_number"), F.col("vehicle_type")
            ),
        }
    )
    return staged.select(*schemas.SILVER_DRIVER_COLUMNS, *keep)


def silver_orders(
    bronze: DataFrame, now: clock.TimeLike = None, drivers: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean, validate, score and enrich bronze order records.

    The courier key is read as an integer, as the source system does; passing
    the bronze ``drivers`` table also resolves keys written as licence numbers
    (see :func:`resolve_driver_key`). ``keep`` names bronze columns to carry along.
    """
    now_ts = clock.as_timestamp(now)
    staged = bronze.select(
        clean_text(F.col("order_id")).alias("order_id"),
        orders.integer_key(F.col("driver_key")).alias("driver_id"),
        clean_text(F.col("driver_key")).alias("_driver_key"),
        clean_text(F.col("user_key")).alias("user_key"),
        clean_text(F.col("restaurant_key")).alias("restaurant_key"),
        clean_text(F.col("payment_key")).alias("payment_key"),
        clean_text(F.col("rating_key")).alias("rating_key"),
        orders.money(F.col("total_amount")).alias("total_amount"),
        parse_timestamp(F.col("order_date")).alias("order_datetime"),
        F.col("load_dts"),
        *keep,
    )
    if drivers is not None:
        staged = resolve_driver_key(staged, drivers)
    ts, amount = F.col("order_datetime"), F.col("total_amount")
    hour = F.hour(ts)
    period = orders.time_period(hour)
    staged = staged.withColumns(
        {
            "order_date": F.to_date(ts),
            "order_hour": hour,
            "order_day_of_week": weekday_name(ts),
            "order_month": F.month(ts),
            "order_year": F.year(ts),
            "is_weekend": orders.is_weekend(ts),
            "time_period": period,
            "delivery_urgency": orders.delivery_urgency(period),
            "order_value_category": orders.value_category(amount),
            "order_size_category": orders.size_category(amount),
            "is_valid": orders.is_valid(F.col("order_id"), F.col("driver_id"), ts, amount),
        }
    )
    staged = staged.withColumns(
        {
            "quality_score": orders.quality_score(F.col("is_valid"), F.col("driver_id"), amount),
            "data_source": F.lit(schemas.ORDERS_DATA_SOURCE),
            "created_at": F.coalesce(F.col("load_dts"), now_ts),
            "updated_at": now_ts,
            "silver_load_timestamp": now_ts,
            "record_hash": _hash(F.col("order_id"), F.col("driver_id"), amount, ts),
        }
    )
    return staged.select(*schemas.SILVER_ORDER_COLUMNS, *keep)


def resolve_driver_key(staged_orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Resolve courier keys written as licence numbers to courier ids.

    An integer key is kept as is. Any other non-NULL key takes the smallest
    non-NULL ``driver_id`` among courier records whose ``license_number``
    equals it exactly; otherwise NULL. The licence lookup has one row per
    licence, so shared or repeated licences never add order rows.

    Orders are read once. Those that need no lookup get a join key of their own:
    integer and NULL keys would otherwise pile up in one shuffle partition. The licence side is aggregated first (partial aggregation per task),
    and adaptive execution picks broadcast or sort-merge from its real size.
    """
    licences = licence_holders(drivers)
    needs_lookup = F.col("driver_id").isNull() & F.col("_driver_key").isNotNull()
    # No licence begins with this character, so the other orders match nothing.
    apart = F.concat(F.lit("\x00"), F.xxhash64("order_id", "order_datetime", "user_key").cast("string"))
    looked_for = F.when(needs_lookup, F.col("_driver_key")).otherwise(apart)
    joined = staged_orders.join(licences, looked_for == F.col("_licence"), "left")
    return joined.withColumn("driver_id", F.coalesce("driver_id", "_licence_driver_id")).select(staged_orders.columns)


def licence_holders(drivers: DataFrame) -> DataFrame:
    """The courier id that each licence number stands for: the smallest that uses it."""
    return (
        drivers.where(F.col("driver_id").isNotNull() & F.col("license_number").isNotNull())
        .groupBy(F.col("license_number").alias("_licence"))
        .agg(F.min("driver_id").try_cast("int").alias("_licence_driver_id"))
    )


def silver_status(bronze: DataFrame, now: clock.TimeLike = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean, validate, categorise and enrich bronze status events; ``keep`` as above."""
    now_ts = clock.as_timestamp(now)
    staged = bronze.select(
        F.col("status_id"),
        clean_text(F.col("order_identifier")).alias("order_id"),
        proper_case(F.col("status_status_name")).alias("status_name"),
        epoch_ms_to_timestamp(F.col("status_timestamp")).alias("status_datetime"),
        *{"dt_current_timestamp": None} | dict.fromkeys(keep),
    )
    ts, name = F.col("status_datetime"), F.col("status_name")
    staged = staged.withColumns(
        {
            "status_date": F.to_date(ts),
            "status_hour": F.hour(ts),
            "status_day_of_week": weekday_name(ts),
            "status_category": events.status_category(name),
            "status_priority": events.status_priority(name),
            "is_business_hours": events.is_business_hours(ts),
            "is_valid": events.is_valid(F.col("order_id"), name, ts),
        }
    )
    staged = staged.withColumns(
        {
            "quality_score": events.quality_score(F.col("is_valid"), ts),
            "data_source": F.lit(schemas.STATUS_DATA_SOURCE),
            "created_at": F.coalesce(parse_timestamp(F.col("dt_current_timestamp")), now_ts),
            "updated_at": now_ts,
            "silver_load_timestamp": now_ts,
            "record_hash": _hash(F.col("status_id"), F.col("order_id"), name, ts),
        }
    )
    return staged.select(*schemas.SILVER_STATUS_COLUMNS, *keep)
