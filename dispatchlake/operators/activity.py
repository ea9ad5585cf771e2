"""Reports on restaurants, couriers, customers and status stages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.common import percent
from dispatchlake.operators.reports import status_gaps

TARGET_MINUTES = 15


def restaurant_load(o: DataFrame) -> DataFrame:
    """Orders, revenue and share of valid orders per restaurant and day, over all orders."""
    return (
        o.groupBy("restaurant_key", "order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
            F.count_if(F.col("is_valid")).alias("valid_orders"),
        )
        .withColumn("pct_valid", percent(F.col("valid_orders"), F.col("order_count")))
        .orderBy("restaurant_key", "order_date")
    )


def courier_daily_activity(o_resolved: DataFrame) -> DataFrame:
    """Valid orders, revenue, first and last order time per courier and day."""
    return (
        o_resolved.where("is_valid")
        .groupBy("driver_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("valid_orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
        )
        .orderBy("driver_id", "order_date")
    )


def customer_retention(o: DataFrame) -> DataFrame:
    """Share of customers who order again, by the month of their first order.

    Orders are reduced to one row per customer and month first, so neither a busy
    customer nor repeated rows weigh in.
    """
    months = (
        o.where(F.col("order_date").isNotNull() & (F.col("user_key") != ""))
        .select("user_key", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    firsts = months.groupBy("user_key").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(firsts, "user_key").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return (
        active.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent(F.col("active_customers"), F.col("cohort_size")).alias("pct_retained"),
        )
        .orderBy("cohort_month", "months_since")
    )


def stage_dwell_sla(s: DataFrame, target_minutes: int = TARGET_MINUTES) -> DataFrame:
    """Per status stage, the share of orders that left it within the target.

    An order's dwell in a stage is the sum of the minutes from each event of the stage
    to the order's next event, so returns to a stage add up.
    """
    events = s.where(F.col("order_id").isNotNull() & F.col("status_datetime").isNotNull())
    moved = ~F.col("from_status").eqNullSafe(F.col("status_name"))
    stays = status_gaps(events).groupBy("order_id", "from_status").agg(
        F.sum("minutes").alias("dwell"), F.max(moved).alias("left")
    )
    leaving = stays.where("left").groupBy("from_status").agg(
        F.count(F.lit(1)).alias("_left"), F.count_if(F.col("dwell") <= target_minutes).alias("_in_target")
    )
    entered = events.groupBy("status_name").agg(F.count_distinct("order_id").alias("orders_entered"))
    return (
        entered.join(leaving, F.col("status_name").eqNullSafe(F.col("from_status")), "left")
        .select(
            "status_name",
            "orders_entered",
            F.coalesce("_left", F.lit(0)).alias("orders_left"),
            F.coalesce("_in_target", F.lit(0)).alias("orders_in_target"),
        )
        .withColumn("pct_in_target", percent(F.col("orders_in_target"), F.col("orders_left")))
        .orderBy("status_name")
    )
