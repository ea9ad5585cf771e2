"""Incremental ingestion of landing files with Structured Streaming.

Each job reads a landing folder as a file stream (files are taken oldest
first by modification time, i.e. in landing order) and keeps its progress in
a checkpoint folder, so each run processes only files not seen before, and a
stopped run resumes where it stopped. Runs use ``availableNow`` triggers:
process everything landed so far, in micro-batches, then stop.

Exactly once. Micro-batch outputs are written by ``foreachBatch`` into a
folder per query and batch, replacing that folder: a batch that is replayed after a
failure rewrites its own folder instead of appending a second copy. Readers
read the table folder and ignore the batch-id column.

State. The latest-status table and the hourly counts are stateful streaming
aggregations (no watermark: late events must still count). Their state lives
in the checkpoint's state store and grows with the number of orders or
(hour, category, order) keys. RocksDB keeps it, so that a batch writes what it
changed and never copies the rest, in one partition per core: every partition
costs a task and a file in every batch, however small. A checkpoint keeps the
store and the number of partitions that it began with.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchlake import schemas
from dispatchlake.operators import silver
from dispatchlake.sources import feeds, status_lines, tables

BATCH_COLUMN = "batch_id"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _file_options(reader, max_files: int | None):
    # Files of any age count: by default those a week older than the newest are skipped.
    reader = reader.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader


def line_stream(spark: SparkSession, sources: list[str], max_files: int | None = None) -> DataFrame:
    """All lines of newly landed files under ``sources``, with their file."""
    streams = [
        _file_options(spark.readStream.format("text"), max_files)
        .load(src)
        .select(F.col("_metadata.file_path").alias("source_file"), "value")
        for src in sources
    ]
    out = streams[0]
    for extra in streams[1:]:
        out = out.unionByName(extra)
    return out


def json_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Records of newly landed JSON Lines files under ``source``."""
    return _file_options(spark.readStream.format("json").schema(schema), max_files).load(source)


def read_batched(spark: SparkSession, path: str, empty: DataFrame | None = None) -> DataFrame:
    """A table written by batch-id folders, without the batch-id column.

    ``empty`` (a DataFrame with the table's schema) is returned while no batch
    has been written yet.
    """
    if empty is not None and not tables.table_exists(spark, path):
        return empty.limit(0)
    df = spark.read.parquet(path)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


def _batch_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]], checkpoint: str):
    """foreachBatch function writing each output into its batch's folder.

    The folder is named by the query and the batch: batches of a new checkpoint count
    from 0 again and must not replace those written before.
    """
    query = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal query
        if query is None:
            query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        shared = len(outputs) > 1
        if shared:
            batch = batch.persist()
        try:
            for path, transform in outputs.values():
                transform(batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={query}-{batch_id}")
        finally:
            if shared:
                batch.unpersist()

    return write


def _start(spark: SparkSession, stream_writer, checkpoint: str) -> StreamingQuery:
    """Start a stream over everything landed so far; it takes the settings of its state along."""
    partitions = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _finish(*queries: StreamingQuery) -> None:
    """Wait for streams that run side by side; if one fails, the others stop."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stream_status_to_bronze(
    spark: SparkSession,
    sources: list[str],
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Append status events of newly landed files to bronze status; quarantine bad lines.

    Every line is parsed against the event schema; ``load_dts`` is the start of
    the micro-batch that wrote the row. Returns the bronze table as stored.
    """
    lines = line_stream(spark, sources, max_files)
    parsed = status_lines.split_lines(lines)

    def good(batch: DataFrame) -> DataFrame:
        events = batch.where(F.col("is_good"))
        return tables.stored_status_names(feeds.bronze_status(events, F.current_timestamp()))

    def bad(batch: DataFrame) -> DataFrame:
        return batch.where(~F.col("is_good")).select("source_file", "value")

    writer = parsed.writeStream.foreachBatch(
        _batch_writer({"bronze": (target, good), "quarantine": (quarantine, bad)}, checkpoint)
    )
    _finish(_start(spark, writer, checkpoint))
    empty = feeds.bronze_status(
        spark.createDataFrame([], "status_id bigint, order_identifier string, status_status_name string, "
                              "status_timestamp double, dt_current_timestamp string"),
        F.current_timestamp(),
    )
    stored = read_batched(spark, target, tables.stored_status_names(empty))
    return tables.flat_status_names(stored).select(*schemas.BRONZE_STATUS_COLUMNS)


def _bronze_order_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Bronze orders of newly landed files; ``load_dts`` is the start of their micro-batch."""
    return feeds.bronze_orders(json_stream(spark, source, schemas.ORDER_RAW, max_files), F.current_timestamp())


def stream_orders_to_bronze(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append order records of newly landed files to bronze orders.

    Unlike the date-mark incremental load, late orders are never skipped: a
    file is new or not, whatever the dates inside it.
    """
    bronze = _bronze_order_stream(spark, source, max_files)
    writer = bronze.writeStream.foreachBatch(_batch_writer({"bronze": (target, lambda b: b)}, checkpoint))
    _finish(_start(spark, writer, checkpoint))
    empty = feeds.bronze_orders(spark.createDataFrame([], schemas.ORDER_RAW))
    return read_batched(spark, target, empty).select(*schemas.BRONZE_ORDER_COLUMNS)


def stream_orders_to_silver(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Turn newly landed order files into silver order rows, row by row.

    The silver order rules need no other row, so every micro-batch is a pure
    projection; the batch time is both the load time and ``now``. The rules read it
    from a column: as a constant it would have them compiled anew for every batch.
    """
    bronze = _bronze_order_stream(spark, source, max_files)

    def to_silver(batch: DataFrame) -> DataFrame:
        return silver.silver_orders(batch, F.col("load_dts"))

    writer = bronze.writeStream.foreachBatch(_batch_writer({"silver": (target, to_silver)}, checkpoint))
    _finish(_start(spark, writer, checkpoint))
    empty = to_silver(feeds.bronze_orders(spark.createDataFrame([], schemas.ORDER_RAW)))
    return read_batched(spark, target, empty).select(*schemas.SILVER_ORDER_COLUMNS)


LATEST_TYPE = (
    "order_id string, event_count bigint, latest struct<status_datetime:timestamp, status_id:bigint, "
    "status_name:string, status_category:string>"
)


def _silver_status_stream(spark: SparkSession, sources: list[str], max_files: int | None) -> DataFrame:
    parsed = status_lines.good_events(line_stream(spark, sources, max_files))
    return silver.silver_status(feeds.bronze_status(parsed, F.current_timestamp()), F.current_timestamp())


def stream_latest_status(
    spark: SparkSession,
    sources: list[str],
    target: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the latest known status of every order while events stream in.

    A streaming aggregation per order id keeps the event count and the
    latest timed event (greatest time, stage, name); each micro-batch adds the
    orders it changed (update mode) to the target, and readers take the
    greatest of an order's rows. A late event still wins when it is later by that ordering.
    """
    events = _silver_status_stream(spark, sources, max_files).where(F.col("order_id").isNotNull())
    latest = events.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max(
            F.when(
                F.col("status_datetime").isNotNull(),
                F.struct("status_datetime", "status_id", "status_name", "status_category"),
            )
        ).alias("latest"),
    )

    writer = latest.writeStream.outputMode("update").foreachBatch(_batch_writer({"latest": (target, lambda b: b)}, checkpoint))
    _finish(_start(spark, writer, checkpoint))
    # Counts and latest events only ever grow, so the greatest of an order's rows are current.
    stored = read_batched(spark, target, spark.createDataFrame([], LATEST_TYPE))
    return (
        stored.groupBy("order_id")
        .agg(F.max("event_count").alias("event_count"), F.max("latest").alias("latest"))
        .where(F.col("latest").isNotNull())
        .select(
            "order_id",
            F.col("latest.status_id").alias("status_id"),
            F.col("latest.status_name").alias("status_name"),
            F.col("latest.status_category").alias("status_category"),
            F.col("latest.status_datetime").alias("status_datetime"),
            "event_count",
        )
        .orderBy("order_id")
    )


def stream_status_counts_hourly(
    spark: SparkSession,
    sources: list[str],
    target: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Event counts and distinct orders per UTC hour and status category, kept up to date.

    Two stateful streams run side by side over the source: one counts events per (hour,
    category); the other keeps each (hour, category, order) once
    (``dropDuplicates``) and counts them. Each adds the hours and categories that
    changed to its table after every micro-batch. No watermark:
    events days late are counted in their own hour.
    """
    events = _silver_status_stream(spark, sources, max_files).where(
        F.col("status_datetime").isNotNull()
    ).select(
        F.date_trunc("hour", "status_datetime").alias("window_start"),
        "status_category",
        "order_id",
    )
    keys = ["window_start", "status_category"]
    event_counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
    order_counts = (
        events.where(F.col("order_id").isNotNull())
        .dropDuplicates(keys + ["order_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_count"))
    )

    root, progress = target.rstrip("/"), checkpoint.rstrip("/")
    streams = {"event_count": event_counts, "order_count": order_counts}
    running = []
    for name, stream in streams.items():
        writer = _batch_writer({name: (f"{root}/{name}", lambda b: b)}, f"{progress}/{name}")
        running.append(_start(spark, stream.writeStream.outputMode("update").foreachBatch(writer), f"{progress}/{name}"))
    _finish(*running)
    counts = []
    for name in streams:
        empty = spark.createDataFrame([], f"window_start timestamp, status_category string, {name} bigint")
        # Each batch adds the totals it changed; totals only ever grow.
        counts.append(read_batched(spark, f"{root}/{name}", empty).groupBy(*keys).agg(F.max(name).alias(name)))
    return (
        counts[0]
        .join(counts[1], keys, "left")
        .select(*keys, "event_count", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
        .orderBy(*keys)
    )
