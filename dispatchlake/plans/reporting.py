"""Reports over a feed folder: each function takes ``(spark, folder)``.

Every function builds the bronze and silver layers of ``folder`` lazily (see
:mod:`dispatchlake.plans.layers`) and returns the report as a DataFrame, so
the whole chain from the landed Parquet feeds to the report is one optimised
Spark plan. ``now`` defaults to the feeds' as-of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlake.functions import clock
from dispatchlake.operators import activity, identity, landing, quality, reports
from dispatchlake.plans.layers import layers, read_feed
from dispatchlake.sources.status_lines import rejected_lines


def driver_performance(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.driver_performance(layers(spark, folder, now).silver_drivers)


def order_patterns(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.order_patterns(layers(spark, folder, now).silver_orders)


def status_tracking(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.status_tracking(layers(spark, folder, now).silver_status)


def approx_unique_orders_by_status(
    spark: SparkSession, folder: str, now: clock.TimeLike = None
) -> DataFrame:
    return reports.approx_unique_orders_by_status(layers(spark, folder, now).silver_status)


def vehicle_distribution(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.vehicle_distribution(layers(spark, folder, now).silver_drivers)


def order_journey(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.order_journey(lay.silver_orders, lay.silver_status)


def driver_assignments(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.driver_assignments(lay.silver_orders, lay.silver_drivers)


def latest_status_summary(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.latest_status_summary(lay.silver_status, lay.silver_orders)


def quality_overview(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.quality_overview(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def order_checks(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.order_checks(layers(spark, folder, now).silver_orders)


def missing_values(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.missing_values(lay.silver_drivers, lay.silver_orders)


def hourly_orders(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.hourly_orders(layers(spark, folder, now).silver_orders)


def weekday_orders(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.weekday_orders(layers(spark, folder, now).silver_orders)


def status_durations(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.status_durations(layers(spark, folder, now).silver_status)


def approx_stage_duration_quantiles(
    spark: SparkSession, folder: str, now: clock.TimeLike = None
) -> DataFrame:
    return reports.approx_stage_duration_quantiles(layers(spark, folder, now).silver_status)


def status_transitions(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.status_transitions(layers(spark, folder, now).silver_status)


def business_hours_split(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.business_hours_split(lay.silver_orders, lay.silver_status)


def revenue_share(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.revenue_share(layers(spark, folder, now).silver_orders)


def driver_geography(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.driver_geography(layers(spark, folder, now).silver_drivers)


def order_value_distribution(
    spark: SparkSession, folder: str, now: clock.TimeLike = None
) -> DataFrame:
    return reports.order_value_distribution(layers(spark, folder, now).silver_orders)


def driver_utilization(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.driver_utilization(lay.silver_drivers, lay.silver_orders)


def city_performance(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.city_performance(lay.silver_drivers, lay.silver_orders)


def completion_rate(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.completion_rate(lay.silver_status, lay.silver_orders)


def calendar_distribution(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.calendar_distribution(layers(spark, folder, now).silver_orders)


def daily_order_summary(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.daily_order_summary(layers(spark, folder, now).silver_orders)


def driver_order_summary(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.driver_order_summary(layers(spark, folder, now).silver_orders_resolved)


def idle_couriers(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.idle_couriers(lay.silver_drivers, lay.silver_orders)


def current_order_status(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.current_order_status(layers(spark, folder, now).silver_status)


def order_delivery_times(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.order_delivery_times(layers(spark, folder, now).silver_status)


def orphan_status_events(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.orphan_status_events(lay.silver_status, lay.silver_orders)


def orders_without_events(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return reports.orders_without_events(lay.silver_orders, lay.silver_status)


def dedup_status_events(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return reports.dedup_status_events(layers(spark, folder, now).silver_status)


def build_silver_drivers(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    """Silver drivers as a DataFrame (the refresh job writes it)."""
    return layers(spark, folder, now).silver_drivers


def build_silver_orders(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return layers(spark, folder, now).silver_orders


def build_silver_orders_resolved(
    spark: SparkSession, folder: str, now: clock.TimeLike = None
) -> DataFrame:
    return layers(spark, folder, now).silver_orders_resolved


def build_silver_status(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return layers(spark, folder, now).silver_status


def bronze_null_profile(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.bronze_null_profile(lay.bronze_drivers, lay.bronze_orders, lay.bronze_status)


def driver_scorecard(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return quality.driver_scorecard(layers(spark, folder, now).silver_drivers)


def order_scorecard(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return quality.order_scorecard(layers(spark, folder, now).silver_orders)


def status_scorecard(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return quality.status_scorecard(layers(spark, folder, now).silver_status)


def silver_value_counts(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.silver_value_counts(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def silver_quality_summary(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.silver_quality_summary(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def table_row_counts(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.table_row_counts(quality.six_tables(lay))


def column_profile(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.column_profile(quality.six_tables(lay, stored_names=True))


def source_lineage(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.source_lineage(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def duplicate_hashes(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.duplicate_hashes(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def freshness(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    lay = layers(spark, folder, now)
    return quality.freshness(lay.silver_drivers, lay.silver_orders, lay.silver_status)


def quarantine_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status lines that do not fit the event schema, unchanged."""
    lines = read_feed(spark, folder, "status_lines")
    return rejected_lines(lines.select("source_file", "line_number", "value")).orderBy(
        "source_file", "line_number"
    )


def validate_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw landing file: total, good and rejected lines."""
    return quality.validate_lines(read_feed(spark, folder, "status_lines"))


def driver_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Courier ids linked through shared licences or phones."""
    return identity.identity_clusters(layers(spark, folder).bronze_drivers)


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, newest event and landing lag per order or status file."""
    return landing.file_arrival_lag(
        read_feed(spark, folder, "landing_files"),
        read_feed(spark, folder, "order_feed"),
        read_feed(spark, folder, "status_feed"),
    )


def restaurant_load(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return activity.restaurant_load(layers(spark, folder, now).silver_orders)


def courier_daily_activity(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return activity.courier_daily_activity(layers(spark, folder, now).silver_orders_resolved)


def customer_retention(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return activity.customer_retention(layers(spark, folder, now).silver_orders)


def stage_dwell_sla(spark: SparkSession, folder: str, now: clock.TimeLike = None) -> DataFrame:
    return activity.stage_dwell_sla(layers(spark, folder, now).silver_status)
