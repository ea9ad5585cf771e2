"""Table upkeep and incremental jobs over stored tables.

- :func:`add_audit_in_place`: widen a stored bronze status table with audit columns.
- :func:`replay_quarantine`: load rejected lines that can be repaired.
- :func:`append_with_schema_change`: append events carrying new fields, merging schemas.
- :func:`write_sized_files` / :func:`write_orders_by_date`: control the file layout.
- :func:`publish_masked`: tables for analysts, without personal data.
- :func:`track_load_drift`: compare landed files by stored summaries.
- :func:`cluster_orders`: files that cover few days and customers each.
- :func:`compact_silver_table`: fewer, larger files, same rows.
- :func:`incremental_orders_load`: append orders dated after the target's load mark.
- :func:`upsert_current_drivers`: keep one current record per courier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.functions.common import emission_time, parse_timestamp
from dispatchlake import schemas
from dispatchlake.functions import clock, masking
from dispatchlake.operators import drift
from dispatchlake.sources import feeds, status_lines, tables


def add_audit_in_place(spark: SparkSession, path: str, load_time: clock.TimeLike = None) -> DataFrame:
    """Add the status audit columns to a stored table under its name.

    A named table shows its old rows until the widened ones take their place (see
    :mod:`dispatchlake.sources.tables`).
    """
    tables.rewrite_table(
        spark,
        path,
        lambda df: feeds.add_audit(df, schemas.STATUS_SOURCE, schemas.STATUS_METHOD, load_time),
    )
    return tables.flat_status_names(tables.read_table(spark, path))


def replay_quarantine(
    spark: SparkSession, quarantine: str, bronze: str, replayed: str, load_time: clock.TimeLike = None
) -> DataFrame:
    """Load the quarantined status lines that only were wrapped wrongly into bronze status.

    ``quarantine`` holds lines with their file and number. Recovered events are appended to
    ``bronze`` with its audit columns and to ``replayed``, the record of what was loaded; then
    only the other lines stay in quarantine. Lines on record are never loaded again, also after
    a run that stopped before it had cleared the quarantine. Returns the record.
    """
    lines = tables.read_table(spark, quarantine)
    place = ["source_file", "line_number"]
    found = status_lines.repaired_lines(lines)
    good = found.where("is_good")
    if tables.table_exists(spark, replayed):
        good = good.join(tables.read_table(spark, replayed).select(*place), place, "left_anti")
    recovered = good.select(*place, *schemas.STATUS_FLAT_COLUMNS)
    # Fixed before the record that it is compared with grows.
    recovered = recovered.checkpoint()
    tables.write_table(tables.stored_status_names(feeds.bronze_status(recovered, load_time)), bronze, mode="append")
    tables.write_table(recovered, replayed, mode="append")
    tables.write_table(found.where("NOT is_good").select(*lines.columns), quarantine)
    return tables.read_table(spark, replayed).orderBy(*place)


NEW_STATUS_FIELDS = ["courier_position_lat", "courier_position_lon", "eta_minutes"]


def append_with_schema_change(
    spark: SparkSession, lines: DataFrame, target: str, load_time: clock.TimeLike = None
) -> DataFrame:
    """Write old-shape events, then append events with new fields under a merged schema.

    Good lines without the new fields (batch A) are written first with the
    bronze status columns; the good lines carrying them (batch B) are
    appended with the wider schema. Reading with schema merging gives every
    row, the new columns NULL on batch A rows.
    """
    parsed = status_lines.good_events(lines)
    base = feeds.add_audit(parsed, schemas.STATUS_SOURCE, schemas.STATUS_METHOD, load_time)
    batch_a = base.where(~F.col("has_new_fields")).select(*schemas.BRONZE_STATUS_COLUMNS)
    batch_b = base.where(F.col("has_new_fields")).select(
        *schemas.BRONZE_STATUS_COLUMNS, *NEW_STATUS_FIELDS
    )
    tables.write_evolving(tables.stored_status_names(batch_a), target, policy="replace")
    tables.write_evolving(tables.stored_status_names(batch_b), target, policy="merge")
    merged = tables.flat_status_names(tables.read_merged(spark, target))
    return merged.select(*schemas.BRONZE_STATUS_COLUMNS, *NEW_STATUS_FIELDS)


def write_sized_files(spark: SparkSession, df: DataFrame, target: str, n_files: int = 4) -> DataFrame:
    """Write ``df`` as ``n_files`` evenly filled files; rows per written file."""
    tables.write_sized(df, target, n_files)
    return (
        tables.read_table(spark, target)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("file_name")
    )


def write_orders_by_date(spark: SparkSession, silver_orders: DataFrame, target: str) -> DataFrame:
    """Lay silver orders out in one folder per order date; rows and files per folder."""
    tables.write_partitioned(silver_orders, target, "order_date")
    return (
        tables.read_table(spark, target)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
        )
        .orderBy("order_date")
    )


def publish_masked(spark: SparkSession, orders: DataFrame, drivers: DataFrame, warehouse: str, secret: str) -> DataFrame:
    """Write silver orders and couriers without personal data; returns the orders.

    Customers and couriers are replaced by tokens, which are the same in both tables, so
    that they still join and count as before.
    """
    courier = masking.token(F.col("driver_id"), "courier", secret).alias("courier_token")
    masked = orders.select(
        "order_id", masking.token(F.col("user_key"), "customer", secret).alias("customer_token"), courier,
        "restaurant_key", "order_datetime", "total_amount", "is_valid",
    )
    tables.write_table(masked, tables.at(warehouse, "masked_orders"))
    tables.write_table(drivers.select(courier, "vehicle_type", "city", "country"), tables.at(warehouse, "masked_couriers"))
    return tables.read_table(spark, tables.at(warehouse, "masked_orders"))


def track_load_drift(spark: SparkSession, landed: dict[str, DataFrame], landing: DataFrame, summaries: str) -> DataFrame:
    """Summarise the files that have no stored summary yet, then compare every file with earlier ones.

    ``landed`` maps feed names to their rows. Files summarised by an earlier run are not read again.
    """
    if tables.table_exists(spark, summaries):
        known = tables.read_table(spark, summaries)
        landed = {
            feed: df.join(known.where(F.col("feed") == feed).select(F.col("file_path").alias("source_file")), "source_file", "left_anti")
            for feed, df in landed.items()
        }
    new = drift.file_summaries(landed).checkpoint()
    tables.write_table(new, summaries, mode="append")
    return drift.load_drift(tables.read_table(spark, summaries), landing)


def cluster_orders(spark: SparkSession, target: str, n_files: int = 16) -> DataFrame:
    """Rewrite silver orders for look-ups by day or customer; the range of both in each file."""
    tables.cluster_table(spark, target, ("order_date", "user_key"), n_files)
    ranges = [f(c).alias(f"{name}_{c}") for c in ("order_date", "user_key") for name, f in (("min", F.min), ("max", F.max))]
    return (
        tables.read_table(spark, tables.table_folder(spark, target))
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("row_count"), *ranges)
        .orderBy("file_name")
    )


def compact_silver_table(
    spark: SparkSession, path: str, target_bytes: int, table_name: str = "silver_status"
) -> DataFrame:
    """Rewrite a table of many small files into fewer files; file and row counts."""
    stats = tables.compact_table(spark, path, target_bytes)
    return spark.createDataFrame(
        [(table_name, stats["files_before"], stats["files_after"], stats["rows_before"], stats["rows_after"])],
        "table_name string, files_before bigint, files_after bigint, rows_before bigint, rows_after bigint",
    )


def incremental_orders_load(
    spark: SparkSession, source: DataFrame, target: str, load_time: clock.TimeLike = None
) -> DataFrame:
    """Append to bronze orders the source rows dated after the target's load mark.

    The mark is the target's largest ``load_dts``; a missing or empty target is
    a first run and takes every row. Rows whose order time is NULL or
    unreadable are not appended once a mark exists. Rows dated before the mark
    are skipped even if they arrived later: streaming ingestion
    (:mod:`dispatchlake.streaming.files`) does not have that gap. Returns the
    appended rows.
    """
    existing = tables.read_table(spark, target) if tables.table_exists(spark, target) else None
    bronze = feeds.bronze_orders(source, load_time)
    order_time = parse_timestamp(F.col("order_date"))
    selected = feeds.new_rows(bronze.withColumn("_t", order_time), existing, "_t", "load_dts").drop("_t")
    tables.write_table(selected, target, mode="append")
    return selected


def upsert_current_drivers(
    spark: SparkSession,
    feed: DataFrame,
    landing: DataFrame,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge courier records into a table of one current record per courier.

    Landing files merge in order of arrival (then path). The surviving record
    of a courier has the latest emission time (``yyyy-MM-dd HH:mm:ss.SSS``;
    NULL or other forms count as earliest), ties going to the later-arriving
    file, then the larger source file, then the larger uuid. Records without a
    courier id are skipped.

    Merged files are recorded in ``progress``; a rerun or a restart merges
    only files not recorded there. Since the survivor is a maximum under one
    total order, merging several files in one step gives the same table as
    merging them one by one; ``files_per_batch`` bounds how many files one
    step takes (all pending files by default).
    """
    files = landing.where(F.col("feed") == "drivers").select("file_path", "arrived_at")
    done = (
        tables.read_table(spark, progress).select("file_path")
        if tables.table_exists(spark, progress)
        else None
    )
    pending = files if done is None else files.join(done, "file_path", "left_anti")
    if files_per_batch is None:
        # Fixed before the progress table it was derived from is appended to.
        batches = [pending.checkpoint(eager=True)]
    else:
        # Ordered batches need the pending file listing (one row per file).
        listing = pending.orderBy("arrived_at", "file_path").select(
            "file_path", F.unix_micros("arrived_at").alias("us")
        ).collect()
        batches = [
            spark.createDataFrame(
                [(r["file_path"], r["us"]) for r in listing[i:i + files_per_batch]],
                "file_path string, us bigint",
            ).select("file_path", F.timestamp_micros("us").alias("arrived_at"))
            for i in range(0, len(listing), files_per_batch)
        ]
    for batch in batches:
        records = (
            feed.where(F.col("driver_id").isNotNull())
            .join(batch, feed["source_file"] == batch["file_path"])
            .drop("file_path")
        )
        _merge_latest(spark, records, target)
        tables.write_table(batch.select("file_path"), progress, mode="append")
    current = tables.read_table(spark, target)
    return current.select("driver_id", *[c for c in _FEED_COLUMNS if c != "driver_id"]).orderBy("driver_id")


_FEED_COLUMNS = [f.name for f in schemas.DRIVER_RAW.fields] + ["source_file"]


def _merge_latest(spark: SparkSession, records: DataFrame, target: str) -> None:
    emitted = emission_time(F.col("dt_current_timestamp"))
    incoming = records.select(*_FEED_COLUMNS, F.col("arrived_at"))
    if tables.table_exists(spark, target):
        merged_input = lambda current: current.select(*_FEED_COLUMNS, "arrived_at").unionByName(incoming)
    else:
        merged_input = None

    def latest(df: DataFrame) -> DataFrame:
        ranked = df.withColumn(
            "_k", F.struct(emitted.alias("t"), F.col("arrived_at"), F.col("source_file"), F.col("uuid"))
        )
        best = ranked.groupBy("driver_id").agg(
            F.max(F.struct(F.col("_k"), *[F.col(c) for c in _FEED_COLUMNS if c != "driver_id"], F.col("arrived_at"))).alias("_b")
        )
        return best.select(
            "driver_id", *[F.col(f"_b.{c}").alias(c) for c in _FEED_COLUMNS if c != "driver_id"],
            F.col("_b.arrived_at").alias("arrived_at"),
        )

    if merged_input is None:
        tables.write_table(latest(incoming), target)
    else:
        tables.rewrite_table(spark, target, lambda current: latest(merged_input(current)))
