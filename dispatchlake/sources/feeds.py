"""Raw feeds to bronze: reading JSON Lines landing folders and adding audit columns.

The landing zone holds one folder per feed, with dated sub-folders and files
that may be gzip-compressed (Spark picks the codec from the file extension).
Reads are recursive and use the declared schemas; schema inference stays an
option because it costs a full extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dispatchlake import schemas
from dispatchlake.functions import clock


class EmptySourceError(RuntimeError):
    """Raised when a feed that must hold rows has none."""


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    pattern: str | None = None,
    keep_file: bool = False,
) -> DataFrame:
    """Read every JSON Lines file under ``path`` (recursively, compressed or not).

    ``schema=None`` infers the schema, which costs an extra pass. ``pattern``
    is a file-name glob such as ``*.jsonl*``. ``keep_file`` adds the source
    file as ``source_file``.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if keep_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Every line of every file under ``path``, with its file as ``source_file``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value")
    )


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep the declared columns in declared order, each cast to its type.

    Missing columns become NULL; values that do not fit the type become NULL.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named ``parent<sep>child``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for child in field.dataType.fields:
                cols.append(F.col(f"`{field.name}`.`{child.name}`").alias(f"{field.name}{sep}{child.name}"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def add_audit(
    df: DataFrame, source: str, method: str | None = None, load_time: clock.TimeLike = None
) -> DataFrame:
    """Append ``load_dts``, ``record_source`` and, when given, ``ingest_method``."""
    audit = {"load_dts": clock.as_timestamp(load_time), "record_source": F.lit(source)}
    if method is not None:
        audit["ingest_method"] = F.lit(method)
    return df.withColumns(audit)


def require_rows(df: DataFrame, what: str = "source") -> DataFrame:
    """Fail when ``df`` has no rows; the check reads at most one row."""
    if df.isEmpty():
        raise EmptySourceError(f"{what} has no rows; nothing was written")
    return df


def bronze_drivers(feed: DataFrame, load_time: clock.TimeLike = None) -> DataFrame:
    """Courier records with declared types and the courier audit columns."""
    return add_audit(apply_schema(feed, schemas.DRIVER_RAW), schemas.DRIVER_SOURCE, None, load_time)


def bronze_orders(feed: DataFrame, load_time: clock.TimeLike = None) -> DataFrame:
    """Order records with declared types and the order audit columns."""
    return add_audit(
        apply_schema(feed, schemas.ORDER_RAW), schemas.ORDER_SOURCE, schemas.ORDER_METHOD, load_time
    )


def with_file(schema: StructType) -> StructType:
    """A feed's schema with the name of the landing file."""
    return StructType([*schema, StructField("source_file", StringType())])


def flat_status(feed: DataFrame, keep_file: bool = False) -> DataFrame:
    """Parsed status events with the nested status record flattened."""
    typed = apply_schema(feed, with_file(schemas.STATUS_RAW) if keep_file else schemas.STATUS_RAW)
    return flatten_structs(typed).select(*schemas.STATUS_FLAT_COLUMNS, *["source_file"] * keep_file)


def bronze_status(flat_events: DataFrame, load_time: clock.TimeLike = None) -> DataFrame:
    """Flattened status events with the status audit columns."""
    return add_audit(
        flat_events.select(*schemas.STATUS_FLAT_COLUMNS),
        schemas.STATUS_SOURCE,
        schemas.STATUS_METHOD,
        load_time,
    )


def new_rows(source: DataFrame, target: DataFrame | None, source_col: str, mark_col: str) -> DataFrame:
    """Rows of ``source`` whose ``source_col`` is later than the target's mark.

    The mark is the largest ``mark_col`` of the target. A missing or empty
    target (NULL mark) is a first run and keeps every row. Rows whose
    ``source_col`` is NULL are never kept once a mark exists. The mark is read at
    once, so that the selection stays the same after rows are added to the target.
    """
    mark = None if target is None else target.agg(F.unix_micros(F.max(mark_col))).first()[0]
    return source if mark is None else source.where(F.col(source_col) > F.timestamp_micros(F.lit(mark)))
