"""Working shifts of couriers: orders with no longer break between them than a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BREAK = dt.timedelta(hours=4)


def courier_shifts(orders: DataFrame, longest_break: dt.timedelta = BREAK) -> DataFrame:
    """Each courier's valid orders split into shifts, with start, end, orders and revenue.

    An order later than ``longest_break`` after the one before opens a new shift. Shifts are
    first made within each day, so that a fleet account with a large share of all orders is
    spread over many tasks; then those that the same break joins are put together, over one
    row per day and shift.
    """
    seconds, at = int(longest_break.total_seconds()), F.col("order_datetime")
    valid = orders.where(F.col("is_valid"))
    parts = (
        valid.groupBy("driver_id", "order_date", F.session_window(at, f"{seconds} seconds"))
        .agg(F.min(at).alias("start"), F.max(at).alias("end"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    )
    in_turn = Window.partitionBy("driver_id").orderBy("start")
    before = F.lag("end").over(in_turn)
    opens = F.coalesce(F.unix_micros("start") - F.unix_micros(before) > seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("shift", F.sum("opens").over(in_turn))
    return (
        numbered.groupBy("driver_id", "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("orders").alias("valid_orders"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
        .drop("shift")
        .orderBy("driver_id", "shift_start")
    )
