"""Data-quality profiles, scorecards and monitoring reports.

Each profile is one aggregate pass per table: conditional counts
(``count_if``) are computed together in a single ``agg`` and unpivoted
afterwards, instead of one scan per measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.common import digits_only, minutes_crossed
from dispatchlake.sources.status_lines import parse_lines
from dispatchlake.sources.tables import stored_status_names


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> Column:
    """``stack`` expression turning labelled columns into (label, value) rows."""
    body = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})")


# Key columns profiled for NULLs in each bronze table, as the tables store them.
BRONZE_NULL_COLUMNS = {
    "drivers": ["driver_id", "phone_number", "first_name"],
    "orders": ["order_id", "driver_key", "total_amount"],
    "status": ["order_identifier", "status.status_name"],
}


def bronze_null_profile(
    bronze_drivers: DataFrame, bronze_orders: DataFrame, bronze_status: DataFrame
) -> DataFrame:
    """NULL counts of the key columns of the three bronze tables.

    Empty or blank text is not NULL; repeated rows count each time.
    """
    tables = {
        "drivers": bronze_drivers,
        "orders": bronze_orders,
        "status": stored_status_names(bronze_status),
    }
    parts = []
    for table, cols in BRONZE_NULL_COLUMNS.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                _stack([(c, c) for c in cols], ("column_name", "null_count")),
            )
        )
    return _union(parts).orderBy("table_name", "column_name")


def driver_scorecard(d: DataFrame) -> DataFrame:
    """One-row quality scorecard of courier records after cleaning."""
    digits = digits_only(F.col("phone_number"))
    age = F.col("vehicle_age_years")
    return d.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("driver_id").alias("unique_drivers"),
        F.count_if(F.col("driver_id").isNull()).alias("null_driver_ids"),
        F.count_if(F.col("full_name").isNull() | (F.col("full_name") == "")).alias("missing_names"),
        F.count_if(digits.isNull() | (F.length(digits) < 10)).alias("invalid_phones"),
        F.count_if(age < 0).alias("invalid_vehicle_age"),
        F.count_if(age > 50).alias("very_old_vehicles"),
    )


def order_scorecard(o: DataFrame) -> DataFrame:
    """One-row quality scorecard of order records after cleaning."""
    return o.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("total_amount") <= 0).alias("invalid_amounts"),
        F.count_if(F.col("driver_id").isNull()).alias("missing_driver_refs"),
        F.count_if(F.col("order_datetime").isNull()).alias("missing_timestamps"),
    )


def status_scorecard(s: DataFrame) -> DataFrame:
    """One-row quality scorecard of status events after cleaning."""
    return s.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("order_id").alias("unique_orders_with_status"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_refs"),
        F.count_if(F.col("status_name").isNull()).alias("missing_status"),
        F.count_if(F.col("status_datetime").isNull()).alias("invalid_timestamps"),
    )


# Derived labels monitored per silver table.
VALUE_COUNT_COLUMNS = {
    "silver_drivers": ["quality_score", "vehicle_category"],
    "silver_orders": ["order_value_category", "order_day_of_week"],
    "silver_status": ["status_category", "status_priority"],
}


def silver_value_counts(d: DataFrame, o: DataFrame, s: DataFrame) -> DataFrame:
    """Frequencies of the monitored labels; one scan and one aggregate per table."""
    tables = {"silver_drivers": d, "silver_orders": o, "silver_status": s}
    parts = []
    for table, cols in VALUE_COUNT_COLUMNS.items():
        pairs = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        )
        parts.append(
            tables[table]
            .select(pairs.alias("p"))
            .groupBy("p.column_name", "p.value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
        )
    return _union(parts).orderBy("table_name", "column_name", "value")


def silver_quality_summary(d: DataFrame, o: DataFrame, s: DataFrame) -> DataFrame:
    """Rows, valid rows and the fractional mean quality score per silver table."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("is_valid")).alias("valid_rows"),
            F.avg("quality_score").cast("double").alias("avg_quality_score"),
        ).select(F.lit(name).alias("table_name"), "*")

    return _union([one(d, "silver_drivers"), one(o, "silver_orders"), one(s, "silver_status")])


TABLE_LABELS = {
    "bronze_drivers": "Bronze Drivers",
    "bronze_orders": "Bronze Orders",
    "bronze_status": "Bronze Status",
    "silver_drivers": "Silver Drivers",
    "silver_orders": "Silver Orders",
    "silver_status": "Silver Status",
}


def six_tables(lay, stored_names: bool = False) -> dict[str, DataFrame]:
    """The bronze and silver tables of a :class:`~dispatchlake.plans.layers.Layers`.

    ``stored_names`` gives bronze status its stored column names.
    """
    status = stored_status_names(lay.bronze_status) if stored_names else lay.bronze_status
    return {
        "bronze_drivers": lay.bronze_drivers,
        "bronze_orders": lay.bronze_orders,
        "bronze_status": status,
        "silver_drivers": lay.silver_drivers,
        "silver_orders": lay.silver_orders,
        "silver_status": lay.silver_status,
    }


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the bronze and silver tables, labelled for display."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(TABLE_LABELS.get(name, name)).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column with its position, SQL type and observed NULL count.

    Names and types come from the schemas (metadata, one row per column);
    NULL counts come from one aggregate pass per table.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        meta = spark.createDataFrame(
            [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
            "table_name string, column_name string, ordinal_position int, data_type string",
        )
        counts = df.agg(
            *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)]
        ).select(_stack([(f.name, f"c{i}") for i, f in enumerate(fields)], ("column_name", "null_count")))
        parts.append(meta.join(counts, "column_name").select(
            "table_name", "column_name", "ordinal_position", "data_type", "null_count"
        ))
    return _union(parts).orderBy("table_name", "ordinal_position")


def source_lineage(d: DataFrame, o: DataFrame, s: DataFrame) -> DataFrame:
    """Rows per source system in silver, first and last load and the load span."""
    loads = _union([df.select("data_source", "silver_load_timestamp") for df in (d, o, s)])
    agg = loads.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("silver_load_timestamp").alias("first_load"),
        F.max("silver_load_timestamp").alias("last_load"),
    )
    return agg.withColumn(
        "load_duration_minutes", minutes_crossed(F.col("first_load"), F.col("last_load"))
    ).orderBy(F.desc("record_count"), "data_source")


# The columns behind each silver table's record hash.
HASHED_COLUMNS = {
    "silver_drivers": ["driver_id", "full_name", "phone_number", "vehicle_type"],
    "silver_orders": ["order_id", "driver_id", "total_amount", "order_datetime"],
    "silver_status": ["status_id", "order_id", "status_name", "status_datetime"],
}


def duplicate_hashes(d: DataFrame, o: DataFrame, s: DataFrame, by: str = "columns") -> DataFrame:
    """Potential duplicates per silver table.

    By default distinct tuples of the hashed columns are counted exactly (a
    NULL equals a NULL); ``by="hash"`` counts distinct 32-bit record hashes,
    which merges a few distinct tuples at scale.
    """
    tables = {"silver_drivers": d, "silver_orders": o, "silver_status": s}
    parts = []
    for name, df in tables.items():
        if by == "hash":
            distinct = F.count_distinct("record_hash")
        else:
            distinct = F.count_distinct(F.struct(*HASHED_COLUMNS[name]))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total_records"), distinct.alias("unique_hashes")).select(
                F.lit(name).alias("table_name"),
                "total_records",
                "unique_hashes",
                (F.col("total_records") - F.col("unique_hashes")).alias("potential_duplicates"),
            )
        )
    return _union(parts).orderBy("table_name")


def freshness(d: DataFrame, o: DataFrame, s: DataFrame) -> DataFrame:
    """Latest and earliest update and row count per silver table."""
    parts = [
        df.agg(
            F.max("updated_at").alias("last_updated"),
            F.min("updated_at").alias("first_updated"),
            F.count(F.lit(1)).alias("total_records"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in {"silver_drivers": d, "silver_orders": o, "silver_status": s}.items()
    ]
    return _union(parts).orderBy("table_name")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Per raw file: all lines, lines that parse as events and rejected lines."""
    parsed = parse_lines(lines.select("source_file", "value"))
    return (
        parsed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col("is_good")).alias("good_lines"),
            F.count_if(~F.col("is_good")).alias("rejected_lines"),
        )
        .orderBy("source_file")
    )


def table_sizes(spark, tables: dict[str, str]) -> DataFrame:
    """Stored size and exact row count per table, largest first.

    ``tables`` maps names to stored Parquet folders. Sizes are summed over the
    data files that hold rows, from the scan's file metadata.
    """
    parts = []
    for name, path in tables.items():
        files = (
            spark.read.parquet(path)
            .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
            .groupBy("f", "b")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            files.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("estimated_rows"),
                F.coalesce(F.sum("b"), F.lit(0)).alias("_bytes"),
            ).select(
                F.lit(name).alias("table_name"),
                "estimated_rows",
                F.round(F.col("_bytes").cast("decimal(24,0)") / F.lit(1048576), 2)
                .cast("double")
                .alias("size_mb"),
            )
        )
    return _union(parts).orderBy(F.desc("size_mb"), "table_name")
