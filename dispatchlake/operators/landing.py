"""Landing-zone reports: per-file arrival lag, incremental-load gaps and the effect of late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions import clock
from dispatchlake.functions.common import epoch_ms_to_timestamp, parse_timestamp


def file_arrival_lag(landing: DataFrame, order_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Per order or status file: rows, newest event time and landing lag in minutes.

    Feed rows are reduced to one row per file before meeting the listing, so
    the join is between two tables of one row per file.
    """
    orders = order_feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(parse_timestamp(F.col("order_date"))).alias("_newest")
    ).withColumn("feed", F.lit("orders"))
    status = status_feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(epoch_ms_to_timestamp(F.col("status.timestamp"))).alias("_newest"),
    ).withColumn("feed", F.lit("status"))
    per_file = orders.unionByName(status)
    files = landing.where(F.col("feed").isin("orders", "status")).select(
        "file_path", "feed", "arrived_at"
    )
    joined = files.join(
        per_file,
        (files["file_path"] == per_file["source_file"]) & (files["feed"] == per_file["feed"]),
        "left",
    )
    seconds = F.unix_micros(files["arrived_at"]).cast("double") - F.unix_micros(F.col("_newest")).cast(
        "double"
    )
    return joined.select(
        files["file_path"],
        files["feed"],
        files["arrived_at"],
        F.coalesce(F.col("_rows"), F.lit(0)).alias("row_count"),
        F.col("_newest").alias("newest_event_at"),
        (seconds / 6e7).alias("lag_minutes"),
    ).orderBy("file_path")


def order_files(landing: DataFrame) -> DataFrame:
    return landing.where(F.col("feed") == "orders").select("file_path", "arrived_at")


def incremental_load_gaps(
    order_feed: DataFrame, landing: DataFrame, cutoff: clock.TimeLike
) -> DataFrame:
    """Rows per later-arriving order file that an incremental load would skip.

    The load mark is the cutoff when some order file arrived at or before it.
    Rows dated at or before the mark, or undated, are skipped; without a mark
    nothing is skipped.
    """
    c = clock.as_timestamp(cutoff)
    files = order_files(landing)
    has_mark = files.where(F.col("arrived_at") <= c).limit(1).count() > 0
    later = files.where(F.col("arrived_at") > c)
    ts = parse_timestamp(F.col("order_date"))
    skipped = (ts.isNull() | (ts <= c)) if has_mark else F.lit(False)
    per_file = order_feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(skipped).alias("skipped_rows")
    )
    return (
        later.join(per_file, later["file_path"] == per_file["source_file"], "left")
        .select(
            "file_path",
            "arrived_at",
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
            F.coalesce(F.col("skipped_rows"), F.lit(0)).alias("skipped_rows"),
        )
        .orderBy("file_path")
    )


def late_event_impact(events: DataFrame, landing: DataFrame) -> DataFrame:
    """Per file that landed after newer events: orders whose current status it changed or began.

    ``events`` are silver status events that kept their ``source_file``. Events are reduced to
    one row per order and file, so an order repeated without end takes a row per file, and the
    files before a file are summed up by day of arrival first.
    """
    files = landing.select(F.col("file_path").alias("source_file"), "arrived_at").dropDuplicates(["source_file"])
    timed = events.where(F.col("order_id").isNotNull() & F.col("status_datetime").isNotNull())
    latest = F.max(F.struct("status_datetime", "status_id", "status_name", "status_category")).alias("latest")
    per_order = timed.groupBy("source_file", "order_id").agg(latest).join(files, "source_file")
    in_turn = [F.col("arrived_at"), F.col("source_file")]
    earlier = Window.partitionBy("order_id").orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, -1)
    known = F.max("latest").over(earlier)
    per_file = (
        per_order.withColumn("known", known)
        .groupBy("source_file", "arrived_at")
        .agg(
            F.max("latest.status_datetime").alias("newest_event_at"),
            F.count_if(F.col("latest") > F.col("known")).alias("changed_orders"),
            F.count_if(F.col("known").isNull()).alias("new_orders"),
        )
        .withColumn("day", F.to_date("arrived_at"))
    )
    days = per_file.groupBy("day").agg(F.max("newest_event_at").alias("newest"))
    before = F.max("newest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    same_day = Window.partitionBy("day").orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, -1)
    newest_before = F.greatest(F.max("newest_event_at").over(same_day), F.col("newest_of_days"))
    return (
        per_file.join(days.select("day", before.alias("newest_of_days")), "day")
        .withColumn("newest_before", newest_before)
        .where(F.col("newest_before") > F.col("newest_event_at"))
        .select(F.col("source_file").alias("file_path"), "arrived_at", "newest_event_at", "changed_orders", "new_orders")
        .orderBy("file_path")
    )
