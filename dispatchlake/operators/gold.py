"""Gold tables: one row per order, ready for analysis.

Both sides of the join are reduced to one row per order first, so an order whose events a
producer keeps repeating costs no more than others.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.common import emission_time
from dispatchlake.operators.history import as_of

#: Milestones of an order and the stage that marks each.
MILESTONES = {
    "placed_at": "Order Placed", "accepted_at": "Accepted", "picked_up_at": "Picked Up",
    "delivered_at": "Delivered", "cancelled_at": "Cancelled",
}
DESCRIBED = ["total_amount", "order_datetime", "driver_id", "user_key", "restaurant_key", "is_valid"]
GOLD_ORDER_COLUMNS = [
    "order_id", "driver_id", "user_key", "restaurant_key", "total_amount", "order_datetime", "is_valid", "emissions",
    *MILESTONES, "current_status",
]


def latest_orders(orders: DataFrame) -> DataFrame:
    """The correction of each order that was emitted last, and how often the order was emitted.

    ``orders`` are silver orders that kept ``dt_current_timestamp``. Among equal times the
    greatest amount, order time, courier, customer and restaurant count, in turn.
    """
    last = F.max(F.struct(emission_time(F.col("dt_current_timestamp")).alias("_emitted"), *DESCRIBED))
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("emissions"), last.alias("_last"))
    return per_order.select("order_id", "emissions", *[F.col(f"_last.{c}").alias(c) for c in DESCRIBED])


def order_milestones(status: DataFrame) -> DataFrame:
    """Per order: the first time of each milestone over valid events, and the present status."""
    at, name = F.col("status_datetime"), F.col("status_name")
    firsts = [F.min(F.when(F.col("is_valid") & (name == stage), at)).alias(column) for column, stage in MILESTONES.items()]
    latest = F.max(F.when(at.isNotNull(), F.struct(at, "status_id", name, "status_category")))
    return status.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*firsts, latest["status_name"].alias("current_status"))


def gold_orders(orders: DataFrame, status: DataFrame) -> DataFrame:
    """One row per order: its last correction, milestones and present status."""
    return latest_orders(orders).join(order_milestones(status), "order_id", "left").select(*GOLD_ORDER_COLUMNS)


def order_facts(gold: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with its courier's vehicle and place as they were when it was placed."""
    orders = gold.select("order_id", "driver_id", "order_datetime", "total_amount", "is_valid")
    version = {"version_from": F.col("valid_from")} | {c: F.col(c) for c in ("vehicle_type", "city", "country")}
    return as_of(orders, history, "driver_id", "order_datetime", version)


#: Parts that the rows of one key are spread over when they meet a list of keys.
SPREAD = 16


def rows_of(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (one column, each key once).

    Every key is repeated for each of a few parts, and rows go to a part by where they were
    read, so that the rows of a very frequent key are not all matched in one task.
    """
    parts = keys.toDF("_key").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = rows.withColumn("_from", F.spark_partition_id() % SPREAD)
    return placed.join(parts, (F.col(column) == F.col("_key")) & (F.col("_from") == F.col("_part")), "left_semi").drop("_from")


def apply_changes(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Gold orders with some of them built anew, and what became of each.

    ``change`` is ``added`` for orders that were not there, ``changed`` if any column
    differs, and ``unchanged`` otherwise.
    """
    old, new = current.alias("old"), rebuilt.alias("new")
    joined = old.join(new, F.col("old.order_id") == F.col("new.order_id"), "full")
    is_rebuilt = F.col("new.order_id").isNotNull()
    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in GOLD_ORDER_COLUMNS])
    change = F.when(F.col("old.order_id").isNull(), "added").when(is_rebuilt & ~same, "changed").otherwise("unchanged")
    values = [F.when(is_rebuilt, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in GOLD_ORDER_COLUMNS]
    return joined.select(*values, change.alias("change"))
