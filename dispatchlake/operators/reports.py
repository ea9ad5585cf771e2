"""Business reports over the silver tables.

``d``, ``o`` and ``s`` are silver drivers, orders and status DataFrames.
Invalid rows are included unless a report says otherwise. Means of integer
columns are truncated toward zero; money means are DECIMAL(14,6) rounded half
up; percentages are 0-100 rounded half up to two places.

Scale notes. Status events hold a hot order id (a replaying producer) and
orders hold a hot courier (a fleet account), so reports that only need
*aggregates over order-event pairs* never materialise the pairs: each side is
first reduced to one row per join key with partial (map-side) aggregation,
and the join multiplies the per-key sums. Reports that must return the pairs
themselves (the journey, the assignments) join the raw rows and leave the
skewed partitions to adaptive execution's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions.common import (
    WEEKDAYS,
    minutes_crossed,
    money_mean,
    money_mean_of,
    percent,
    ratio2,
    truncated_mean,
)
from dispatchlake.operators.sequences import previous_in_order

BUSINESS_HOURS_LABEL = "Business Hours (9-18)"
OFF_HOURS_LABEL = "Non-Business Hours"


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_valid"))


def _money_sum(col: Column) -> Column:
    return F.sum(col).cast("decimal(20,2)")


def driver_performance(d: DataFrame) -> DataFrame:
    """Valid courier records and mean quality score per vehicle and experience."""
    keys = ["vehicle_type", "vehicle_category", "experience_level"]
    return (
        _valid(d)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("driver_count"),
            truncated_mean(F.col("quality_score")).alias("avg_quality_score"),
        )
        .orderBy(F.desc("driver_count"), *keys)
    )


def order_patterns(o: DataFrame) -> DataFrame:
    """Orders, mean value and revenue by weekday, time period and urgency."""
    keys = ["order_day_of_week", "time_period", "delivery_urgency"]
    return (
        o.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_mean(F.col("total_amount")).alias("avg_order_value"),
            _money_sum(F.col("total_amount")).alias("total_revenue"),
        )
        .orderBy(F.desc("order_count"), *keys)
    )


def status_tracking(s: DataFrame) -> DataFrame:
    """Events and distinct orders per status category, name and priority."""
    keys = ["status_category", "status_name", "status_priority"]
    return (
        s.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("status_count"),
            F.count_distinct("order_id").alias("unique_orders"),
        )
        .orderBy("status_category", F.desc("status_count"), "status_name", "status_priority")
    )


def approx_unique_orders_by_status(s: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Status tracking with a HyperLogLog++ estimate of distinct orders.

    The sketch has a fixed size per group, so the distinct count needs no
    shuffle of order ids; ``rsd`` is the relative standard deviation.
    """
    keys = ["status_category", "status_name", "status_priority"]
    return (
        s.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("status_count"),
            F.approx_count_distinct("order_id", rsd).alias("approx_unique_orders"),
        )
        .orderBy("status_category", F.desc("status_count"), "status_name", "status_priority")
    )


def vehicle_distribution(d: DataFrame) -> DataFrame:
    """Valid courier records per vehicle category, type and experience, with ages."""
    keys = ["vehicle_category", "vehicle_type", "experience_level"]
    age = F.col("vehicle_age_years")
    return (
        _valid(d)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("vehicle_count"),
            truncated_mean(age).alias("avg_vehicle_age"),
            F.min(age).alias("min_vehicle_age"),
            F.max(age).alias("max_vehicle_age"),
        )
        .orderBy(F.desc("vehicle_count"), *keys)
    )


JOURNEY_ORDER_COLUMNS = [
    "order_id",
    "total_amount",
    "order_day_of_week",
    "time_period",
    "delivery_urgency",
]
JOURNEY_EVENT_COLUMNS = ["status_name", "status_category", "status_datetime", "is_business_hours"]


def order_journey(o: DataFrame, s: DataFrame, min_amount: float = 50) -> DataFrame:
    """Status history of every order above ``min_amount``, keeping orders without events.

    Written as an inner join plus the orders with no event (an anti join
    against the distinct event order ids) instead of a left join: adaptive
    execution can split a skewed partition on either side of an inner join,
    but only the left side of a left join, and the hot key is on the event side.
    """
    big = o.where(F.col("total_amount") > min_amount).select(*JOURNEY_ORDER_COLUMNS)
    events = s.where(F.col("order_id").isNotNull()).select("order_id", *JOURNEY_EVENT_COLUMNS)
    matched = big.join(events, "order_id", "inner")
    event_ids = events.select("order_id").distinct()
    unmatched = big.join(event_ids, "order_id", "left_anti").select(
        *JOURNEY_ORDER_COLUMNS,
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            JOURNEY_EVENT_COLUMNS, ["string", "string", "timestamp", "boolean"]
        )],
    )
    return matched.select(*JOURNEY_ORDER_COLUMNS, *JOURNEY_EVENT_COLUMNS).unionByName(
        unmatched
    ).orderBy(
        "order_id",
        "status_datetime",
        "status_name",
        "status_category",
        "is_business_hours",
        "total_amount",
        "order_day_of_week",
        "time_period",
        "delivery_urgency",
    )


def driver_assignments(o: DataFrame, d: DataFrame) -> DataFrame:
    """Valid orders with every valid record of the courier that carried them."""
    orders = _valid(o).select(
        "order_id", "driver_id", "total_amount", "order_value_category", "delivery_urgency"
    )
    drivers = _valid(d).select(
        "driver_id",
        F.col("full_name").alias("driver_name"),
        "vehicle_type",
        "vehicle_category",
        F.col("city").alias("driver_city"),
        "experience_level",
    )
    return (
        orders.join(drivers, "driver_id", "inner")
        .select(
            "order_id",
            "total_amount",
            "order_value_category",
            "delivery_urgency",
            "driver_name",
            "vehicle_type",
            "vehicle_category",
            "driver_city",
            "experience_level",
        )
        .orderBy(
            F.desc("total_amount"),
            "order_id",
            "driver_name",
            "vehicle_type",
            "vehicle_category",
            "driver_city",
            "experience_level",
            "order_value_category",
            "delivery_urgency",
        )
    )


def latest_events(s: DataFrame) -> DataFrame:
    """Per order id (NULL ids together as one id) the latest timed event.

    Latest means greatest ``status_datetime``, then ``status_id``, then
    ``status_name``, NULLs lowest. A max over a struct is a plain hash
    aggregate with map-side partial results, so a hot order id is reduced on
    every task before the shuffle; a ranking window would sort it in one task.
    """
    latest = F.max(
        F.struct(
            F.col("status_datetime"),
            F.col("status_id"),
            F.col("status_name"),
            F.col("status_category"),
        )
    )
    return (
        s.where(F.col("status_datetime").isNotNull())
        .groupBy("order_id")
        .agg(latest.alias("_latest"))
        .select(
            "order_id",
            F.col("_latest.status_id").alias("status_id"),
            F.col("_latest.status_name").alias("status_name"),
            F.col("_latest.status_category").alias("status_category"),
            F.col("_latest.status_datetime").alias("status_datetime"),
        )
    )


def _amounts_by_order(o: DataFrame) -> DataFrame:
    """One row per non-NULL order id: rows, amount sum and non-NULL amount count."""
    return (
        o.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("total_amount").alias("_amount"),
            F.count("total_amount").alias("_amounts"),
        )
    )


def latest_status_summary(s: DataFrame, o: DataFrame) -> DataFrame:
    """Orders by their latest status, with the mean value of those orders."""
    latest = latest_events(s)
    paired = latest.join(_amounts_by_order(o), "order_id", "left")
    return (
        paired.groupBy("status_category", "status_name")
        .agg(
            F.count("order_id").alias("orders_with_status"),
            money_mean_of(F.sum("_amount"), F.sum("_amounts")).alias("avg_order_value"),
        )
        .orderBy(F.desc("orders_with_status"), "status_category", "status_name")
    )


def quality_overview(d: DataFrame, o: DataFrame, s: DataFrame) -> DataFrame:
    """Quality score range, valid rows and share of valid rows per table."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            truncated_mean(F.col("quality_score")).alias("avg_quality_score"),
            F.min("quality_score").alias("min_quality_score"),
            F.max("quality_score").alias("max_quality_score"),
            F.count_if(F.col("is_valid")).alias("valid_records"),
            F.count(F.lit(1)).alias("total_records"),
        ).select(F.lit(name).alias("table_name"), "*")

    parts = one(d, "Drivers").unionByName(one(o, "Orders")).unionByName(one(s, "Status"))
    return parts.withColumn(
        "pct_valid", percent(F.col("valid_records"), F.col("total_records"))
    ).orderBy("table_name")


def order_checks(o: DataFrame) -> DataFrame:
    """One row: orders without courier, invalid orders, non-positive amounts."""
    agg = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("driver_id").isNull()).alias("orders_without_driver"),
        F.count_if(~F.col("is_valid")).alias("invalid_orders"),
        F.count_if(F.col("total_amount") <= 0).alias("orders_with_invalid_amount"),
    )
    return agg.select(
        "*",
        percent(F.col("orders_without_driver"), F.col("total_orders")).alias(
            "pct_orders_without_driver"
        ),
        percent(F.col("invalid_orders"), F.col("total_orders")).alias("pct_invalid_orders"),
    )


def missing_values(d: DataFrame, o: DataFrame) -> DataFrame:
    """Missing values of four monitored silver columns.

    Courier phone and make count NULL, empty and all-space text; order courier
    id and amount count NULL.
    """

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    drivers = d.agg(
        F.count_if(blank("phone_number")).alias("phone_number"),
        F.count_if(blank("vehicle_make")).alias("vehicle_make"),
        F.count(F.lit(1)).alias("total_count"),
    ).select(
        F.lit("silver_drivers").alias("table_name"),
        F.expr("stack(2, 'phone_number', phone_number, 'vehicle_make', vehicle_make) as (column_name, null_count)"),
        "total_count",
    )
    orders = o.agg(
        F.count_if(F.col("driver_id").isNull()).alias("driver_id"),
        F.count_if(F.col("total_amount").isNull()).alias("total_amount"),
        F.count(F.lit(1)).alias("total_count"),
    ).select(
        F.lit("silver_orders").alias("table_name"),
        F.expr("stack(2, 'driver_id', driver_id, 'total_amount', total_amount) as (column_name, null_count)"),
        "total_count",
    )
    return drivers.unionByName(orders).orderBy("table_name", "column_name")


def hourly_orders(o: DataFrame) -> DataFrame:
    """Orders, mean value, weekend/weekday split and revenue per hour of day."""
    return (
        o.groupBy("order_hour")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_mean(F.col("total_amount")).alias("avg_order_value"),
            F.count_if(F.col("is_weekend")).alias("weekend_orders"),
            F.count_if(~F.col("is_weekend")).alias("weekday_orders"),
            _money_sum(F.col("total_amount")).alias("total_revenue"),
        )
        .orderBy("order_hour")
    )


def weekday_orders(o: DataFrame) -> DataFrame:
    """Orders, revenue, mean value and high-urgency share per weekday, Monday first."""
    agg = o.groupBy("order_day_of_week").agg(
        F.count(F.lit(1)).alias("order_count"),
        _money_sum(F.col("total_amount")).alias("total_revenue"),
        money_mean(F.col("total_amount")).alias("avg_order_value"),
        F.count_if(F.col("delivery_urgency") == "High").alias("high_urgency_orders"),
    )
    day_order = F.array_position(F.array(*[F.lit(w) for w in WEEKDAYS]), F.col("order_day_of_week"))
    return agg.withColumn(
        "pct_high_urgency", percent(F.col("high_urgency_orders"), F.col("order_count"))
    ).orderBy(day_order.asc_nulls_first(), "order_day_of_week")


MICROS_PER_HOUR = 3_600_000_000


def status_gaps(s: DataFrame) -> DataFrame:
    """Every timed event after the first of its order, with minutes since the previous.

    NULL order ids form one order. Events are ordered by time, stage number and
    name, ascending with NULLs first. See :mod:`dispatchlake.operators.sequences`
    for how a hot order is spread over many tasks.
    """
    timed = s.where(F.col("status_datetime").isNotNull()).select(
        "order_id",
        F.unix_micros("status_datetime").alias("event_us"),
        "status_id",
        "status_name",
    )
    pairs = previous_in_order(
        timed,
        "order_id",
        ["event_us", "status_id", "status_name"],
        ["event_us", "status_name"],
        F.floor(F.col("event_us") / MICROS_PER_HOUR),
    )
    return pairs.select(
        "order_id",
        "status_name",
        F.col("prev_status_name").alias("from_status"),
        minutes_crossed(
            F.timestamp_micros(F.col("prev_event_us")), F.timestamp_micros(F.col("event_us"))
        ).alias("minutes"),
    )


def status_durations(s: DataFrame) -> DataFrame:
    """Minutes from each order's previous event, by the later event's status name."""
    gaps = status_gaps(s)
    minutes = F.col("minutes")
    return (
        gaps.groupBy("status_name")
        .agg(
            F.count(F.lit(1)).alias("status_count"),
            truncated_mean(minutes).alias("avg_minutes_from_prev_status"),
            F.min(minutes).alias("min_minutes_from_prev"),
            F.max(minutes).alias("max_minutes_from_prev"),
        )
        .orderBy(F.desc("avg_minutes_from_prev_status"), "status_name")
    )


def approx_stage_duration_quantiles(s: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the status gaps per status name.

    ``percentile_approx`` keeps a bounded summary per group and task, merges
    them after the shuffle and returns values that occur in the data; a rank
    error of at most ``1 / accuracy`` of the group size.
    """
    gaps = status_gaps(s)
    q = F.percentile_approx(F.col("minutes"), [0.5, 0.9, 0.99], accuracy)
    return (
        gaps.groupBy("status_name")
        .agg(F.count(F.lit(1)).alias("status_count"), q.alias("_q"))
        .select(
            "status_name",
            "status_count",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
            F.col("_q")[2].alias("p99_minutes"),
        )
        .orderBy("status_name")
    )


def status_transitions(s: DataFrame) -> DataFrame:
    """How often each status follows each other status within an order."""
    gaps = status_gaps(s.where(F.col("order_id").isNotNull()))
    return (
        gaps.groupBy(F.col("from_status"), F.col("status_name").alias("to_status"))
        .agg(
            F.count(F.lit(1)).alias("transition_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .orderBy(F.desc("transition_count"), "from_status", "to_status")
    )


def business_hours_split(o: DataFrame, s: DataFrame) -> DataFrame:
    """Order-event pairs, mean value and revenue inside and outside business hours.

    An order counts once per event, as pairs. Both sides are reduced to one
    row per order id (and business-hour flag) before the join, and the pair
    totals are products of the per-key counts and sums.
    """
    events = (
        s.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("is_business_hours")).alias("_in"),
            F.count_if(~F.col("is_business_hours")).alias("_out"),
        )
    )
    paired = events.join(_amounts_by_order(o), "order_id", "inner")

    def side(n: str) -> list[Column]:
        return [
            F.coalesce(F.sum(F.col(n) * F.col("_rows")), F.lit(0)).alias(f"{n}_pairs"),
            F.sum(F.col(n) * F.col("_amount")).alias(f"{n}_amount"),
            F.sum(F.col(n) * F.col("_amounts")).alias(f"{n}_amounts"),
        ]

    totals = paired.agg(*side("_in"), *side("_out"))
    stacked = totals.select(
        F.expr(
            f"stack(2, '{BUSINESS_HOURS_LABEL}', _in_pairs, _in_amount, _in_amounts, "
            f"'{OFF_HOURS_LABEL}', _out_pairs, _out_amount, _out_amounts) "
            "as (time_category, order_count, _amount, _amounts)"
        )
    )
    return stacked.select(
        "time_category",
        F.col("order_count").cast("bigint").alias("order_count"),
        money_mean_of(F.col("_amount"), F.col("_amounts")).alias("avg_order_value"),
        F.when(F.col("_amounts") > 0, F.col("_amount").cast("decimal(20,2)")).alias("total_revenue"),
    ).orderBy("time_category")


def revenue_share(o: DataFrame) -> DataFrame:
    """Revenue of valid orders by size and time period, with each group's share."""
    keys = ["order_size_category", "time_period"]
    amount = F.col("total_amount")
    groups = _valid(o).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        _money_sum(amount).alias("total_revenue"),
        money_mean(amount).alias("avg_order_value"),
        F.min(amount).alias("min_order_value"),
        F.max(amount).alias("max_order_value"),
    )
    # A window over the few groups gives the grand total without reading orders again.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return groups.withColumn(
        "pct_of_total_revenue", percent(F.col("total_revenue"), grand)
    ).orderBy(F.desc("total_revenue"), *keys)


def driver_geography(d: DataFrame, min_drivers: int = 2) -> DataFrame:
    """Valid courier records by country, city and vehicle, for groups of two or more."""
    keys = ["country", "city", "vehicle_type", "vehicle_category"]
    return (
        _valid(d)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("driver_count"),
            truncated_mean(F.col("vehicle_age_years")).alias("avg_vehicle_age"),
            F.count_if(F.col("driver_profile_completeness") == "Complete").alias(
                "complete_profiles"
            ),
        )
        .where(F.col("driver_count") >= min_drivers)
        .orderBy(F.desc("driver_count"), *keys)
    )


def order_value_distribution(o: DataFrame) -> DataFrame:
    """Spread of valid order amounts by value and size category."""
    keys = ["order_value_category", "order_size_category"]
    amount = F.col("total_amount")
    return (
        _valid(o)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_mean(amount).alias("avg_amount"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.stddev_samp(amount).alias("amount_std_dev"),
        )
        .orderBy(*keys)
    )


def _valid_orders_by_driver(o: DataFrame) -> DataFrame:
    return (
        _valid(o)
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_amount"),
            F.count("total_amount").alias("_amounts"),
        )
    )


def driver_utilization(d: DataFrame, o: DataFrame) -> DataFrame:
    """Couriers and their valid orders per vehicle category, experience and city.

    Every valid courier record pairs with every valid order of its id; a
    courier with two valid records counts its orders twice. Orders are first
    reduced to one row per courier id, so a fleet courier is summed map-side.
    """
    keys = ["vehicle_category", "experience_level", "city"]
    drivers = _valid(d).select("driver_id", *keys)
    paired = drivers.join(_valid_orders_by_driver(o), "driver_id", "left")
    agg = paired.groupBy(*keys).agg(
        F.count_distinct("driver_id").alias("unique_drivers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("total_orders"),
        money_mean_of(F.sum("_amount"), F.sum("_amounts")).alias("avg_order_value"),
    )
    return agg.select(
        *keys,
        "unique_drivers",
        "total_orders",
        ratio2(F.col("total_orders"), F.col("unique_drivers")).alias("avg_orders_per_driver"),
        "avg_order_value",
    ).orderBy(F.desc("total_orders"), *keys)


def city_performance(d: DataFrame, o: DataFrame) -> DataFrame:
    """Couriers, valid orders and revenue per city.

    Valid courier records pair with all orders of their id; pairs whose order
    is valid or has a NULL order id are kept, as are couriers with no order at
    all. A courier whose orders are all invalid (with ids) vanishes. Orders
    are reduced per courier id before the join.
    """
    keep = F.col("is_valid") | F.col("order_id").isNull()
    per_driver = o.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count_if(keep).alias("_kept"),
        F.count(F.when(keep, F.col("order_id"))).alias("_ids"),
        F.sum(F.when(keep, F.col("total_amount"))).alias("_amount"),
        F.count(F.when(keep, F.col("total_amount"))).alias("_amounts"),
    )
    drivers = _valid(d).select("driver_id", "city", "country")
    paired = drivers.join(per_driver, "driver_id", "left").where(
        F.col("_kept").isNull() | (F.col("_kept") > 0)
    )
    agg = paired.groupBy("city", "country").agg(
        F.count_distinct("driver_id").alias("driver_count"),
        F.coalesce(F.sum("_ids"), F.lit(0)).alias("order_count"),
        F.sum("_amount").cast("decimal(20,2)").alias("total_revenue"),
        money_mean_of(F.sum("_amount"), F.sum("_amounts")).alias("avg_order_value"),
    )
    return (
        agg.where(F.col("driver_count") > 0)
        .select(
            "city",
            "country",
            "driver_count",
            "order_count",
            "total_revenue",
            "avg_order_value",
            ratio2(F.col("order_count"), F.col("driver_count")).alias("orders_per_driver"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.desc("order_count"), "city", "country")
    )


def completion_rate(s: DataFrame, o: DataFrame) -> DataFrame:
    """Share of valid orders that reached a final status, by order value category.

    A group is a distinct (order id, amount, value category) among valid
    orders with at least one valid event. All of a group's events are the
    valid events of its order id, so events reduce to one row per order id
    (any final event, distinct categories) before the join.
    """
    per_order = (
        _valid(s)
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("status_category") == "Final").alias("_completed"),
            F.count_distinct("status_category").alias("_stages"),
        )
    )
    groups = (
        _valid(o)
        .select("order_id", "total_amount", "order_value_category")
        .distinct()
        .join(per_order, "order_id", "inner")
    )
    agg = groups.groupBy("order_value_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("_completed")).alias("completed_orders"),
        truncated_mean(F.col("_stages")).alias("avg_status_stages"),
        money_mean(F.col("total_amount")).alias("avg_order_value"),
    )
    return agg.select(
        "order_value_category",
        "total_orders",
        "completed_orders",
        percent(F.col("completed_orders"), F.col("total_orders")).alias("completion_rate_pct"),
        "avg_status_stages",
        "avg_order_value",
    ).orderBy(F.desc("completion_rate_pct"), "order_value_category")


def calendar_distribution(o: DataFrame) -> DataFrame:
    """Order counts by month (pooled over years) and by year, in one list.

    One scan and one aggregation: each order emits its (metric, value) pairs.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("Orders by Month").alias("metric"), F.col("order_month").alias("v")),
            F.struct(F.lit("Orders by Year").alias("metric"), F.col("order_year").alias("v")),
        )
    )
    return (
        o.select(pairs.alias("p"))
        .groupBy(F.col("p.metric").alias("metric"), F.col("p.v").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("metric", "order_month")
    )


def daily_order_summary(o: DataFrame) -> DataFrame:
    """Per order date: all orders, valid orders, distinct customers, valid revenue."""
    return (
        o.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("is_valid")).alias("valid_orders"),
            F.count_distinct("user_key").alias("distinct_customers"),
            _money_sum(F.when(F.col("is_valid"), F.col("total_amount"))).alias("valid_revenue"),
        )
        .orderBy("order_date")
    )


def driver_order_summary(o_resolved: DataFrame) -> DataFrame:
    """Per courier id: valid orders, distinct orders, revenue, first and last order."""
    return (
        _valid(o_resolved)
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("valid_orders"),
            F.count_distinct("order_id").alias("distinct_orders"),
            _money_sum(F.col("total_amount")).alias("revenue"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
        )
        .orderBy("driver_id")
    )


def idle_couriers(d: DataFrame, o: DataFrame) -> DataFrame:
    """Valid couriers with no valid order, and whether they have any order at all."""
    couriers = _valid(d).groupBy("driver_id").agg(F.count(F.lit(1)).alias("courier_records"))
    # One pass over orders: a courier is busy if any of its orders is valid.
    carried = o.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(F.bool_or("is_valid").alias("busy"))
    return (
        couriers.join(carried, "driver_id", "left")
        .where(~F.coalesce("busy", F.lit(False)))
        .select("driver_id", "courier_records", F.col("busy").isNotNull().alias("any_orders"))
        .orderBy("driver_id")
    )


def current_order_status(s: DataFrame) -> DataFrame:
    """Latest timed status of every order id, with the order's event count."""
    counts = s.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max(
            F.when(
                F.col("status_datetime").isNotNull(),
                F.struct(
                    F.col("status_datetime"),
                    F.col("status_id"),
                    F.col("status_name"),
                    F.col("status_category"),
                ),
            )
        ).alias("_latest"),
    )
    return (
        counts.where(F.col("_latest").isNotNull())
        .select(
            "order_id",
            F.col("_latest.status_id").alias("status_id"),
            F.col("_latest.status_name").alias("status_name"),
            F.col("_latest.status_category").alias("status_category"),
            F.col("_latest.status_datetime").alias("status_datetime"),
            "event_count",
        )
        .orderBy("order_id")
    )


def order_delivery_times(s: DataFrame) -> DataFrame:
    """Minutes from the first Order Placed event to the first Delivered event."""
    name, ts = F.col("status_name"), F.col("status_datetime")
    per_order = _valid(s).groupBy("order_id").agg(
        F.min(F.when(name == "Order Placed", ts)).alias("placed_at"),
        F.min(F.when(name == "Delivered", ts)).alias("delivered_at"),
    )
    seconds = F.unix_micros("delivered_at").cast("double") - F.unix_micros("placed_at").cast("double")
    return (
        per_order.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
        .select("order_id", "placed_at", "delivered_at", (seconds / 6e7).alias("delivery_minutes"))
        .orderBy("order_id")
    )


def orphan_status_events(s: DataFrame, o: DataFrame) -> DataFrame:
    """Events whose order id matches no order record, grouped by that id."""
    per_order = s.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("status_datetime").alias("first_event_at"),
        F.max("status_datetime").alias("last_event_at"),
    )
    known = o.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.join(known, "order_id", "left_anti").orderBy("order_id")


def orders_without_events(o: DataFrame, s: DataFrame) -> DataFrame:
    """Order ids with no status event at all, and their order-row count."""
    per_order = o.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    seen = s.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.join(seen, "order_id", "left_anti").orderBy("order_id")


def dedup_status_events(s: DataFrame) -> DataFrame:
    """One row per distinct event (stage, order, name, time), with its copies.

    Grouping treats NULL as equal to NULL, so partial copies with missing
    fields collapse too.
    """
    keys = ["status_id", "order_id", "status_name", "status_datetime"]
    return s.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).orderBy(*keys)
