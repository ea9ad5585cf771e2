"""Silver refresh, report publishing and the nightly chain.

The silver tables are written once and every report reads the *stored*
silver tables, so the cleaning rules run once per refresh rather than once
per report. Profiles and scorecards are published as small tables next to
the silver ones.

Tables that do not need each other are written side by side: many of them end in a few
tasks, and the cores that these leave idle work on the next table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.functions import clock
from dispatchlake.operators import quality, reports, silver
from dispatchlake.plans import ingest
from dispatchlake.sources import tables

SILVER_TABLES = ("silver_drivers", "silver_orders", "silver_status")
DEFAULT_COMPACT_BYTES = 128 * 1024 * 1024
# Tables written at the same time.
SIDE_BY_SIDE = 4


def _side_by_side(spark: SparkSession, step: Callable[[Any], Any], items: Iterable) -> list:
    """``step`` of every item, a few at a time, in the order of the items.

    When one fails, those under way end, no other begins, and its error is raised.
    """
    pool = ThreadPoolExecutor(SIDE_BY_SIDE)
    try:
        # Wrapped anew for each item: threads must not share the properties of their Spark jobs.
        runs = [pool.submit(inheritable_thread_target(spark)(step), item) for item in items]
        for run in wait(runs, return_when=FIRST_EXCEPTION).done:
            run.result()
        return [run.result() for run in runs]
    finally:
        pool.shutdown(cancel_futures=True)


def refresh_silver_layer(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    warehouse: str,
    now: clock.TimeLike = None,
    compact_bytes: int = DEFAULT_COMPACT_BYTES,
) -> DataFrame:
    """Rebuild the three silver tables from bronze in one run.

    ``warehouse`` is a database or a folder. ``bronze`` maps ``drivers``, ``orders``
    and ``status`` to bronze DataFrames. Steps: profile bronze NULLs; build silver with one shared
    ``now``; publish the three scorecards and the value counts; write the
    silver tables (replacing contents and schema); read each back and count
    it; compact each; publish the quality summary. Returns the read-back
    counts.
    """
    now_ts = clock.as_timestamp(clock.run_time(spark) if now is None else now)
    tables.write_table(
        quality.bronze_null_profile(bronze["drivers"], bronze["orders"], bronze["status"]),
        tables.at(warehouse, "bronze_null_profile"),
    )
    built = {
        "silver_drivers": silver.silver_drivers(bronze["drivers"], now_ts),
        "silver_orders": silver.silver_orders(bronze["orders"], now_ts),
        "silver_status": silver.silver_status(bronze["status"], now_ts),
    }

    def write(table: tuple[str, DataFrame]) -> None:
        name, df = table
        tables.write_table(df, tables.at(warehouse, name))

    _side_by_side(spark, write, built.items())
    stored = {name: tables.read_table(spark, tables.at(warehouse, name)) for name in SILVER_TABLES}
    d, o, s = (stored[n] for n in SILVER_TABLES)
    published = {
        "driver_scorecard": quality.driver_scorecard(d),
        "order_scorecard": quality.order_scorecard(o),
        "status_scorecard": quality.status_scorecard(s),
        "silver_value_counts": quality.silver_value_counts(d, o, s),
    }
    _side_by_side(spark, write, published.items())
    counts = [
        tables.read_table(spark, tables.at(warehouse, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SILVER_TABLES
    ]
    result = reduce(DataFrame.unionByName, counts).collect()
    _side_by_side(spark, lambda name: tables.compact_table(spark, tables.at(warehouse, name), compact_bytes), SILVER_TABLES)
    stored = {name: tables.read_table(spark, tables.at(warehouse, name)) for name in SILVER_TABLES}
    tables.write_table(
        quality.silver_quality_summary(*(stored[n] for n in SILVER_TABLES)),
        tables.at(warehouse, "silver_quality_summary"),
    )
    return spark.createDataFrame(result, "table_name string, row_count bigint")


def refresh_silver_catalog(spark: SparkSession, warehouse: str, now: clock.TimeLike = None) -> DataFrame:
    """Rebuild the silver tables of a database from its bronze tables, laid out by date.

    Orders carry the couriers that their licences name. Orders and events have one folder per
    day, so that a query for one day reads that day only; undated rows have a folder of their
    own. Readers see each table's old rows until its new ones are complete. Returns the rows,
    and those with a courier, of every table and day.
    """
    drivers, orders, status = (
        tables.read_table(spark, tables.at(warehouse, name)) for name in ("bronze_drivers", "bronze_orders", "bronze_status")
    )
    now_ts = clock.as_timestamp(clock.run_time(spark) if now is None else now)
    built = {
        "silver_drivers": (silver.silver_drivers(drivers, now_ts), None),
        "silver_orders": (silver.silver_orders(orders, now_ts, drivers=drivers), "order_date"),
        "silver_status": (silver.silver_status(tables.flat_status_names(status), now_ts), "status_date"),
    }
    counts = []
    for name, (df, day) in built.items():
        if day:
            tables.write_partitioned(df, tables.at(warehouse, name), day)
        else:
            tables.write_table(df, tables.at(warehouse, name))
        stored = tables.read_table(spark, tables.at(warehouse, name))
        couriers = F.count("driver_id") if "driver_id" in stored.columns else F.lit(None).cast("bigint")
        layout_date = F.col(day) if day else F.lit(None).cast("date")
        counts.append(
            stored.groupBy(F.lit(name).alias("table_name"), layout_date.alias("layout_date")).agg(
                F.count(F.lit(1)).alias("row_count"), couriers.alias("courier_rows")
            )
        )
    return reduce(DataFrame.unionByName, counts).orderBy("table_name", "layout_date")


def report_builders(
    spark: SparkSession, warehouse: str
) -> dict[str, Callable[[], DataFrame]]:
    """Every report over the stored bronze and silver tables of ``warehouse``."""
    def t(name: str) -> DataFrame:
        return tables.read_table(spark, tables.at(warehouse, name))

    def six(stored_names: bool) -> dict[str, DataFrame]:
        status = t("bronze_status")
        if not stored_names:
            status = tables.flat_status_names(status)
        return {
            "bronze_drivers": t("bronze_drivers"),
            "bronze_orders": t("bronze_orders"),
            "bronze_status": status,
            "silver_drivers": t("silver_drivers"),
            "silver_orders": t("silver_orders"),
            "silver_status": t("silver_status"),
        }

    d, o, s = (lambda: t("silver_drivers")), (lambda: t("silver_orders")), (lambda: t("silver_status"))
    return {
        "table_row_counts": lambda: quality.table_row_counts(six(False)),
        "column_profile": lambda: quality.column_profile(six(True)),
        "driver_performance": lambda: reports.driver_performance(d()),
        "order_patterns": lambda: reports.order_patterns(o()),
        "status_tracking": lambda: reports.status_tracking(s()),
        "vehicle_distribution": lambda: reports.vehicle_distribution(d()),
        "order_journey": lambda: reports.order_journey(o(), s()),
        "driver_assignments": lambda: reports.driver_assignments(o(), d()),
        "latest_status_summary": lambda: reports.latest_status_summary(s(), o()),
        "quality_overview": lambda: reports.quality_overview(d(), o(), s()),
        "order_checks": lambda: reports.order_checks(o()),
        "missing_values": lambda: reports.missing_values(d(), o()),
        "hourly_orders": lambda: reports.hourly_orders(o()),
        "weekday_orders": lambda: reports.weekday_orders(o()),
        "status_durations": lambda: reports.status_durations(s()),
        "business_hours_split": lambda: reports.business_hours_split(o(), s()),
        "revenue_share": lambda: reports.revenue_share(o()),
        "driver_geography": lambda: reports.driver_geography(d()),
        "order_value_distribution": lambda: reports.order_value_distribution(o()),
        "driver_utilization": lambda: reports.driver_utilization(d(), o()),
        "source_lineage": lambda: quality.source_lineage(d(), o(), s()),
        "duplicate_hashes": lambda: quality.duplicate_hashes(d(), o(), s()),
        "freshness": lambda: quality.freshness(d(), o(), s()),
        "city_performance": lambda: reports.city_performance(d(), o()),
        "completion_rate": lambda: reports.completion_rate(s(), o()),
        "table_sizes": lambda: quality.table_sizes(
            spark,
            {name: tables.table_folder(spark, tables.at(warehouse, name)) for name in (
                "bronze_drivers", "bronze_orders", "bronze_status",
                "silver_drivers", "silver_orders", "silver_status",
            )},
        ),
        "calendar_distribution": lambda: reports.calendar_distribution(o()),
    }


def reports_target(warehouse: str) -> str:
    """Where a warehouse keeps its reports: beside its tables in a database, else in a folder of their own."""
    return warehouse if tables.is_name(warehouse) else tables.at(warehouse, "reports")


def publish_reports(spark: SparkSession, warehouse: str, target: str | None = None) -> DataFrame:
    """Write every report as its own table; returns each report's written row count."""
    out = target or reports_target(warehouse)

    def publish(report: tuple[str, Callable[[], DataFrame]]) -> DataFrame:
        name, build = report
        tables.write_table(build(), tables.at(out, name))
        return (
            tables.read_table(spark, tables.at(out, name))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
        )

    counts = _side_by_side(spark, publish, report_builders(spark, warehouse).items())
    rows = reduce(DataFrame.unionByName, counts).collect()
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def nightly_refresh(
    spark: SparkSession,
    landing: dict[str, str | list[str]],
    warehouse: str,
    now: clock.TimeLike = None,
    load_time: clock.TimeLike = None,
) -> DataFrame:
    """Landing folders -> bronze -> silver -> published reports, stopping at the first failure.

    ``landing`` maps ``drivers`` and ``orders`` to folders and ``status`` to a
    list of folders (parsed and raw event files). Returns the row counts of
    the six tables written.
    """
    if load_time is None:
        load_time = clock.run_time(spark)
    ingest.ingest_drivers(spark, landing["drivers"], tables.at(warehouse, "bronze_drivers"), load_time)
    ingest.ingest_orders(spark, landing["orders"], tables.at(warehouse, "bronze_orders"), load_time)
    status_sources = landing["status"]
    if isinstance(status_sources, str):
        status_sources = [status_sources]
    ingest.ingest_status(
        spark, status_sources, tables.at(warehouse, "bronze_status"), tables.at(warehouse, "status_quarantine"), load_time
    )
    bronze = {
        "drivers": tables.read_table(spark, tables.at(warehouse, "bronze_drivers")),
        "orders": tables.read_table(spark, tables.at(warehouse, "bronze_orders")),
        "status": ingest.read_bronze_status(spark, tables.at(warehouse, "bronze_status")),
    }
    refresh_silver_layer(spark, bronze, warehouse, now)
    reports_in = reports_target(warehouse)
    publish_reports(spark, warehouse, reports_in)
    return tables.read_table(spark, tables.at(reports_in, "table_row_counts"))
