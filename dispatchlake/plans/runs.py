"""Jobs over a feed folder that write tables: each takes ``(spark, folder)``.

Every call writes into a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it reads back, so runs never
interfere with each other or with production tables.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.functions import clock, masking
from dispatchlake.operators import landing as landing_reports
from dispatchlake.operators import gold, quality, shifts, silver
from dispatchlake.plans import delivery_eta, gold_refresh, maintenance, order_forecast, refresh, reporting
from dispatchlake.plans.layers import layers, read_feed
from dispatchlake.sources import tables

# Default look-back of the incremental order load: files that landed in the
# last week before the feeds' as-of time are the ones the load still has to take.
INCREMENTAL_LOOKBACK = dt.timedelta(days=7)


def default_cutoff(spark: SparkSession, folder: str) -> Column:
    """The incremental load's cutoff: one look-back before the latest landing."""
    latest = read_feed(spark, folder, "landing_files").agg(F.max("arrived_at")).scalar()
    return latest - F.make_dt_interval(F.lit(INCREMENTAL_LOOKBACK.days))


def _warehouse(spark: SparkSession, folder: str, lay) -> str:
    root = session.run_dir(spark, "warehouse")
    tables.write_table(lay.bronze_drivers, f"{root}/bronze_drivers")
    tables.write_table(lay.bronze_orders, f"{root}/bronze_orders")
    tables.write_table(tables.stored_status_names(lay.bronze_status), f"{root}/bronze_status")
    return root


def run_database(spark: SparkSession, label: str) -> str:
    """A fresh database for the named tables of one run."""
    folder = session.run_dir(spark, label)
    return tables.create_database(spark, folder.rsplit("/", 1)[-1].replace("-", "_"), folder)


def refresh_silver_catalog(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Write the bronze tables by name, then rebuild silver by name, laid out by date."""
    lay = layers(spark, folder, now)
    warehouse = run_database(spark, "catalog")
    tables.write_table(lay.bronze_drivers, f"{warehouse}.bronze_drivers")
    tables.write_table(lay.bronze_orders, f"{warehouse}.bronze_orders")
    tables.write_table(tables.stored_status_names(lay.bronze_status), f"{warehouse}.bronze_status")
    return refresh.refresh_silver_catalog(spark, warehouse, lay.now)


def refresh_silver_layer(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Write bronze from the feeds, then rebuild, profile, write and compact silver."""
    lay = layers(spark, folder, now)
    root = _warehouse(spark, folder, lay)
    bronze = {
        "drivers": tables.read_table(spark, f"{root}/bronze_drivers"),
        "orders": tables.read_table(spark, f"{root}/bronze_orders"),
        "status": tables.flat_status_names(tables.read_table(spark, f"{root}/bronze_status")),
    }
    return refresh.refresh_silver_layer(spark, bronze, root, lay.now)


def publish_reports(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Write bronze from the feeds and silver from the stored bronze, then publish every report as a table."""
    lay = layers(spark, folder, now)
    root = _warehouse(spark, folder, lay)
    drivers, orders, status = (
        tables.read_table(spark, f"{root}/{name}") for name in ("bronze_drivers", "bronze_orders", "bronze_status")
    )
    for name, df in (
        ("silver_drivers", silver.silver_drivers(drivers, lay.now)),
        ("silver_orders", silver.silver_orders(orders, lay.now)),
        ("silver_status", silver.silver_status(tables.flat_status_names(status), lay.now)),
    ):
        tables.write_table(df, f"{root}/{name}")
    return refresh.publish_reports(spark, root).orderBy("report_name")


def table_sizes(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Stored size and row count of the six bronze and silver tables."""
    lay = layers(spark, folder, now)
    root = _warehouse(spark, folder, lay)
    for name, df in (
        ("silver_drivers", lay.silver_drivers),
        ("silver_orders", lay.silver_orders),
        ("silver_status", lay.silver_status),
    ):
        tables.write_table(df, f"{root}/{name}")
    names = ["bronze_drivers", "bronze_orders", "bronze_status", "silver_drivers", "silver_orders", "silver_status"]
    return quality.table_sizes(spark, {n: f"{root}/{n}" for n in names})


def write_sized_files(spark: SparkSession, folder: str, n_files: int = 4) -> DataFrame:
    """Bronze orders written as ``n_files`` evenly filled files."""
    target = session.run_dir(spark, "bronze-orders-sized")
    return maintenance.write_sized_files(spark, layers(spark, folder).bronze_orders, target, n_files)


def write_orders_by_date(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Silver orders written in one folder per order date."""
    target = session.run_dir(spark, "silver-orders-by-date")
    return maintenance.write_orders_by_date(spark, layers(spark, folder, now).silver_orders, target)


def append_with_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Old-shape raw events written, new-shape ones appended, read back merged."""
    target = session.run_dir(spark, "bronze-status-evolving")
    lay = layers(spark, folder)
    return maintenance.append_with_schema_change(
        spark, read_feed(spark, folder, "status_lines"), target, lay.load_time
    )


def upsert_current_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per courier, merged file by file in landing order."""
    warehouse = run_database(spark, "current-drivers")
    return maintenance.upsert_current_drivers(
        spark,
        read_feed(spark, folder, "driver_feed"),
        read_feed(spark, folder, "landing_files"),
        f"{warehouse}.current_drivers",
        f"{warehouse}.merged_files",
    )


def incremental_load_gaps(
    spark: SparkSession, folder: str, cutoff: clock.TimeLike = None
) -> DataFrame:
    """Per order file landed after the cutoff: rows the incremental load would skip."""
    c = default_cutoff(spark, folder) if cutoff is None else clock.as_timestamp(cutoff)
    return landing_reports.incremental_load_gaps(
        read_feed(spark, folder, "order_feed"), read_feed(spark, folder, "landing_files"), c
    )


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table into a fresh run folder and read it back."""
    path = f"{session.run_dir(spark, 'tables')}/{name}"
    tables.write_table(df, path)
    return tables.read_table(spark, path)


def write_silver_drivers(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the silver drivers table."""
    return _stored(spark, layers(spark, folder, now).silver_drivers, "silver_drivers")


def write_silver_orders(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the silver orders table."""
    return _stored(spark, layers(spark, folder, now).silver_orders, "silver_orders")


def write_silver_status(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the silver status table."""
    return _stored(spark, layers(spark, folder, now).silver_status, "silver_status")


def write_driver_history(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the versions of every courier."""
    return _stored(spark, layers(spark, folder, now).driver_history, "driver_history").orderBy("driver_id", "valid_from")


def write_gold_orders(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the gold orders table."""
    return _stored(spark, layers(spark, folder, now).gold_orders, "gold_orders")


def refresh_gold_orders(spark: SparkSession, folder: str, cutoff: clock.TimeLike = None) -> DataFrame:
    """Store gold orders as of the cutoff, then bring them up to date with the files landed since."""
    lay, warehouse = layers(spark, folder), run_database(spark, "gold")
    places = f"{warehouse}.gold_orders", f"{warehouse}.applied_files"
    gold_refresh.refresh_gold_orders(lay, *places, until=default_cutoff(spark, folder) if cutoff is None else cutoff)
    return gold_refresh.refresh_gold_orders(lay, *places)


def write_order_facts(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Build, write and read back the order facts, over stored gold orders and courier versions."""
    lay = layers(spark, folder, now)
    orders = _stored(spark, lay.gold_orders, "gold_orders")
    return _stored(spark, gold.order_facts(orders, _stored(spark, lay.driver_history, "driver_history")), "order_facts")


def replay_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze status and the quarantine, then load the rejected lines that can be repaired."""
    lay = layers(spark, folder)
    warehouse = run_database(spark, "replay")
    tables.write_table(tables.stored_status_names(lay.bronze_status), f"{warehouse}.bronze_status")
    tables.write_table(reporting.quarantine_status_lines(spark, folder), f"{warehouse}.status_quarantine")
    places = (f"{warehouse}.{name}" for name in ("status_quarantine", "bronze_status", "replayed_lines"))
    return maintenance.replay_quarantine(spark, *places, lay.load_time)


def courier_shifts(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Working shifts of every courier over orders with resolved courier keys."""
    return shifts.courier_shifts(layers(spark, folder, now).silver_orders_resolved)


def train_delivery_eta(spark: SparkSession, folder: str, cutoff: clock.TimeLike = delivery_eta.CUTOFF) -> DataFrame:
    """Train and save the model of delivery times, then test the saved one on later orders.

    Training goes over the examples several times, so they are stored first.
    """
    model_folder = f"{session.run_dir(spark, 'models')}/delivery_eta"
    examples = _stored(spark, delivery_eta.delivery_examples(layers(spark, folder).silver_status), "delivery_examples")
    delivery_eta.train_delivery_eta(examples, model_folder, cutoff)
    later = examples.where(F.col("delivered_at") >= clock.as_timestamp(cutoff))
    return delivery_eta.predict_minutes(later, model_folder)


def forecast_hourly_orders(spark: SparkSession, folder: str, cutoff: clock.TimeLike = order_forecast.CUTOFF) -> DataFrame:
    """Train and save the model of orders per hour, then compare the saved one with the next four weeks."""
    model_folder = f"{session.run_dir(spark, 'models')}/hourly_orders"
    orders = layers(spark, folder).silver_orders
    order_forecast.train_order_forecast(orders, model_folder, cutoff)
    return order_forecast.forecast_orders(orders, model_folder, cutoff)


def publish_masked_orders(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write orders and couriers for analysts, with tokens for customers and couriers.

    Runs with the same secret give the same tokens. Without one, a fresh secret is drawn and
    forgotten, and tokens match within this run only.
    """
    lay = layers(spark, folder)
    return maintenance.publish_masked(
        spark, lay.silver_orders_resolved, lay.silver_drivers, run_database(spark, "masked"), secret or secrets.token_hex(32)
    )


def cluster_silver_orders(spark: SparkSession, folder: str, n_files: int = 16) -> DataFrame:
    """Write silver orders under a name, then lay them out for look-ups by day or customer."""
    target = f"{run_database(spark, 'clustered')}.silver_orders"
    tables.write_table(layers(spark, folder).silver_orders, target)
    return maintenance.cluster_orders(spark, target, n_files)


def track_load_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all landed files, then compare each with the earlier ones of its feed."""
    lay = layers(spark, folder)
    landed = {feed: lay.feed(name) for feed, name in (("drivers", "driver_feed"), ("orders", "order_feed"), ("status", "status_feed"))}
    return maintenance.track_load_drift(spark, landed, lay.feed("landing_files"), f"{session.run_dir(spark, 'drift')}/summaries")


def late_event_impact(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """What files that landed after newer events changed in the current status of orders."""
    lay = layers(spark, folder, now)
    return landing_reports.late_event_impact(lay.status_by_file, lay.feed("landing_files"))


def write_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected raw lines to the quarantine table and read it back, in file order."""
    rejected = reporting.quarantine_status_lines(spark, folder)
    return _stored(spark, rejected, "status_quarantine").orderBy("source_file", "line_number")
