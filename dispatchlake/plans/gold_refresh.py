"""Keeping the stored gold orders up to date as files land.

Only orders that new files can have changed are built again: those with new rows or events,
and those whose courier key now stands for another courier because of new courier records.
All others are carried over as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions import clock
from dispatchlake.functions.common import clean_text
from dispatchlake.operators import gold, silver
from dispatchlake.plans.layers import Layers
from dispatchlake.sources import tables


def touched_orders(before: Layers, new: Layers, after: Layers) -> DataFrame:
    """Ids of the orders whose gold row may differ once new files are added to earlier ones."""
    known = silver.licence_holders(before.bronze_drivers).toDF("_licence", "_before")
    holders = silver.licence_holders(after.bronze_drivers).join(known, "_licence", "left")
    renamed = holders.where(~F.col("_licence_driver_id").eqNullSafe(F.col("_before"))).select("_licence")
    keys = before.bronze_orders.select(clean_text(F.col("order_id")).alias("order_id"), clean_text(F.col("driver_key")).alias("_courier"))
    ids = [new.bronze_orders.select(clean_text(F.col("order_id")).alias("order_id")), new.silver_status.select("order_id")]
    found = gold.rows_of(keys, "_courier", renamed).select("order_id").unionByName(ids[0]).unionByName(ids[1])
    return found.where(F.col("order_id").isNotNull()).distinct()


def refresh_gold_orders(lay: Layers, target: str, progress: str, until: clock.TimeLike = None) -> DataFrame:
    """Apply files that landed since the last run to the gold table, or build it if absent.

    ``progress`` lists the files that the table holds; ``until`` leaves out files that landed
    later. Rows of files that the listing does not name count as there from the start. A
    run that stops before it has noted its files applies them again, which changes no value.
    Returns the table, with what the run did to each order in ``change``.
    """
    spark = lay.spark
    listing = lay.feed("landing_files").select("file_path", "arrived_at")
    is_later = F.lit(False) if until is None else F.col("arrived_at") > clock.as_timestamp(until)
    later = listing.where(is_later).checkpoint()
    after = lay.of_files(later, within=False)
    pending = listing.join(later, "file_path", "left_anti").select("file_path")
    if not tables.table_exists(spark, target):
        tables.write_table(after.gold_orders.withColumn("change", F.lit("added")), target)
        tables.write_table(pending, progress)
        return tables.read_table(spark, target)
    pending = pending.join(tables.read_table(spark, progress), "file_path", "left_anti").checkpoint()
    before = lay.of_files(later.select("file_path").unionByName(pending), within=False)
    touched = touched_orders(before, lay.of_files(pending), after).checkpoint()
    rebuilt = gold.gold_orders(
        gold.rows_of(after.emitted_orders, "order_id", touched), gold.rows_of(after.silver_status, "order_id", touched)
    )
    tables.rewrite_table(spark, target, lambda current: gold.apply_changes(current, rebuilt))
    tables.write_table(pending, progress, mode="append")
    return tables.read_table(spark, target)
