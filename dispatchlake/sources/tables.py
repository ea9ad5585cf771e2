"""Stored tables, addressed by catalog name or by folder.

A target with a slash is a folder of Parquet files (format is a parameter); any other
target is a name, ``table`` or ``database.table``.

Named tables are replaced in one step. New contents go to a folder of their own; when all
of it is written, one catalog statement points the name there, with columns, types and
folder layout. Readers find the old rows or the new ones, and a failed write changes
nothing. Earlier versions stay on disk for readers that still use them
(:func:`unused_versions` lists them).

A folder that is replaced is written beside the old one first; then both are renamed.
A failed write changes nothing there either, and the old folder is kept under another name,
but between the two renames readers find no table. Tables that are read while they are
replaced should have a name.
"""
from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dispatchlake import schemas

DEFAULT_FORMAT = "parquet"
FOLDER_PROPERTY = "dispatchlake.folder"

# Stored names of the flattened status columns (the source kept the dots).
STORED_STATUS_NAMES = {
    "status_status_name": "status.status_name",
    "status_timestamp": "status.timestamp",
}


def stored_status_names(bronze_status: DataFrame) -> DataFrame:
    """Bronze status with the stored, dotted column names."""
    return bronze_status.withColumnsRenamed(
        {k: v for k, v in STORED_STATUS_NAMES.items() if k in bronze_status.columns}
    )


def flat_status_names(stored: DataFrame) -> DataFrame:
    """Bronze status as read from storage, with the flat column names."""
    back = {v: k for k, v in STORED_STATUS_NAMES.items()}
    return stored.withColumnsRenamed({k: v for k, v in back.items() if k in stored.columns})


def is_name(target: str) -> bool:
    """Whether a target is a catalog name rather than a folder."""
    return "/" not in target


def at(warehouse: str, table: str) -> str:
    """The target of a table in a warehouse, which is a database or a folder."""
    return f"{warehouse}.{table}" if is_name(warehouse) else f"{warehouse.rstrip('/')}/{table}"


def _quoted(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def read_table(spark: SparkSession, target: str, fmt: str = DEFAULT_FORMAT, **options) -> DataFrame:
    """Scan a stored table."""
    if is_name(target):
        return spark.table(_quoted(*target.split(".")))
    return spark.read.options(**options).format(fmt).load(target)


def table_exists(spark: SparkSession, target: str) -> bool:
    if is_name(target):
        return spark.catalog.tableExists(_quoted(*target.split(".")))
    fs, jpath = _fs(spark, target)
    return bool(fs.exists(jpath))


def table_folder(spark: SparkSession, target: str) -> str:
    """The folder that holds the table's files now."""
    if not is_name(target):
        return target.rstrip("/")
    return spark.sql(f"SHOW TBLPROPERTIES {_quoted(*target.split('.'))} ('{FOLDER_PROPERTY}')").first()["value"]


def write_table(
    df: DataFrame, target: str, fmt: str = DEFAULT_FORMAT, mode: str = "overwrite", partition_by: str | None = None
) -> None:
    """Replace (or with ``mode="append"`` extend) a table; it is created if absent.

    ``df`` may read the table that it replaces. ``partition_by`` lays the rows out in one
    folder per value of a column.
    """
    spark = df.sparkSession
    exists = table_exists(spark, target)
    if mode == "append" and exists:
        df.write.mode("append").format(fmt).save(table_folder(spark, target))
    elif is_name(target):
        folder = f"{_versions_folder(spark, target)}/{uuid.uuid4().hex}"
        _write_new(df, folder, fmt, partition_by)
        _publish(spark, target, folder, fmt, df.schema)
    elif not exists:
        _write_new(df, target, fmt, partition_by)
    else:
        staging = f"{target.rstrip('/')}.__new-{uuid.uuid4().hex[:12]}"
        _write_new(df, staging, fmt, partition_by)
        replaced = f"{target.rstrip('/')}.__replaced-{uuid.uuid4().hex[:12]}"
        _rename(spark, target, replaced)
        try:
            _rename(spark, staging, target)
        except Exception:
            _rename(spark, replaced, target)
            raise


def _write_new(df: DataFrame, folder: str, fmt: str, partition_by: str | None) -> None:
    if partition_by:
        df.write.format(fmt).partitionBy(partition_by).save(folder)
        if data_files(df.sparkSession, folder):
            return
    # Without rows no folder says how the table is laid out, so that an empty file keeps its columns.
    df.write.format(fmt).mode("append").save(folder)


def _versions_folder(spark: SparkSession, name: str) -> str:
    *database, table = name.split(".")
    known = spark.catalog.getDatabase(database[0] if database else spark.catalog.currentDatabase())
    return f"{known.locationUri.rstrip('/')}/{table}"


def _publish(spark: SparkSession, name: str, folder: str, fmt: str, schema: StructType, merged: bool = False) -> None:
    """Point a name at a folder, in one catalog statement."""
    options = " WITH (mergeSchema = true)" if merged else ""
    source = f"{fmt}.{_quoted(folder)}{options}"
    stored = {field.name: field.dataType for field in spark.sql(f"SELECT * FROM {source}").schema}
    columns = [
        _quoted(f.name) if stored[f.name] == f.dataType else f"CAST({_quoted(f.name)} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}"
        for f in schema
    ]
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quoted(*name.split('.'))} TBLPROPERTIES ('{FOLDER_PROPERTY}' = '{folder}') "
        f"AS SELECT {', '.join(columns)} FROM {source}"
    )


def create_database(spark: SparkSession, name: str, folder: str) -> str:
    """A database whose tables are stored under ``folder``, unless it exists; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(name)} LOCATION '{folder}'")
    return name


def unused_versions(spark: SparkSession, name: str) -> list[str]:
    """Folders with earlier contents of a named table, for whoever clears them away."""
    fs, folder = _fs(spark, _versions_folder(spark, name))
    current = table_folder(spark, name).rsplit("/", 1)[-1]
    return sorted(str(f.getPath()) for f in fs.listStatus(folder) if f.getPath().getName() != current)


def write_evolving(df: DataFrame, target: str, policy: str = "merge", fmt: str = DEFAULT_FORMAT) -> None:
    """Write despite a changed schema.

    ``merge`` appends the new files, and rows written earlier keep all their values: a named
    table shows the columns of both at once, and folders are read by :func:`read_merged`.
    ``replace`` overwrites contents and schema.
    """
    if policy not in ("merge", "replace"):
        raise ValueError(f"unknown schema policy {policy!r}")
    spark = df.sparkSession
    known = read_table(spark, target).schema if is_name(target) and table_exists(spark, target) else None
    write_table(df, target, fmt, "append" if policy == "merge" else "overwrite")
    if policy == "merge" and known is not None:
        added = [field for field in df.schema if field.name not in known.names]
        _publish(spark, target, table_folder(spark, target), fmt, StructType([*known, *added]), merged=True)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder whose files carry different schemas, merging them."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def data_files(spark: SparkSession, target: str) -> list[tuple[str, int]]:
    """Data files of a table (recursively) with their sizes, skipping hidden and marker files.

    This lists file metadata, which is bounded by the number of files.
    """
    fs, jpath = _fs(spark, table_folder(spark, target))
    root = fs.makeQualified(jpath).toString()
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        path = str(status.getPath())
        if not any(part.startswith(("_", ".")) for part in path[len(root) :].split("/")):
            out.append((path, int(status.getLen())))
    return out


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    # A rename onto a folder would move the source into it.
    if fs.exists(jdst) or not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def rewrite_table(spark: SparkSession, target: str, fn, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace a table by ``fn(current table)`` under the same name."""
    write_table(fn(read_table(spark, target, fmt)), target, fmt)


def write_sized(df: DataFrame, path: str, n_files: int = 4, fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``n_files`` evenly filled files, or as many files as there are rows.

    Rows are numbered over all partitions, from one count per partition, and dealt
    out in turn.
    """
    rows = df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id() % (1 << 33)})
    counts = {r._part: r["count"] for r in rows.groupBy("_part").count().collect()}
    starts, before = [], 0
    for part in range(max(counts, default=0) + 1):
        starts.append(F.lit(before))
        before += counts.get(part, 0)
    number = F.get(F.array(*starts), F.col("_part")) + F.col("_row")
    dealt = rows.withColumn("_file", (number % n_files).cast("int")).repartitionById(n_files, "_file")
    write_table(dealt.drop("_part", "_row", "_file"), path, fmt)


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = DEFAULT_FORMAT) -> None:
    """One folder per value of ``column`` (NULL gets its own folder).

    Rows are clustered by the column first so each folder is written by as
    few tasks as its size needs (``rebalance`` splits large values).
    """
    write_table(df.hint("rebalance", column), path, fmt, partition_by=column)


def compact_table(spark: SparkSession, path: str, target_bytes: int, fmt: str = DEFAULT_FORMAT) -> dict:
    """Rewrite a table of many small files into about ``size / target_bytes`` files.

    Returns file and row counts before and after. The rows are unchanged.
    """
    before = data_files(spark, path)
    rows_before = read_table(spark, path, fmt).count()
    total = sum(size for _, size in before)
    n_files = max(1, min(len(before), math.ceil(total / max(1, target_bytes))))
    if n_files < len(before):
        rewrite_table(spark, path, lambda df: df.coalesce(n_files), fmt)
    after = data_files(spark, path)
    rows_after = read_table(spark, path, fmt).count()
    return {
        "files_before": len(before),
        "files_after": len(after),
        "rows_before": rows_before,
        "rows_after": rows_after,
    }


def _cuts(df: DataFrame, column: str, parts: int) -> list:
    """Values that cut a column's rows into about equal ranges, from Spark's own range partitions."""
    ranges = df.where(F.col(column).isNotNull()).select(column).repartitionByRange(parts, column)
    ends = ranges.groupBy(F.spark_partition_id()).agg(F.max(column).alias("end")).orderBy("end")
    return [r["end"] for r in ends.select(F.col("end").cast("string")).collect()][:-1]


def _range_number(value: Column, cuts: Column) -> Column:
    return F.coalesce(F.size(F.filter(cuts, lambda cut: cut < value)), F.lit(0))


def cluster_table(spark: SparkSession, target: str, columns: tuple[str, str], n_files: int = 16, fmt: str = DEFAULT_FORMAT) -> None:
    """Rewrite a table so that a filter on either of two columns needs only a part of its files.

    Both columns are cut into ranges of about equal size, and the cells of this grid are
    numbered along a Z-curve, which keeps near cells near. Each file takes a block of the curve
    and is sorted by it, so that files, and the row groups in them, cover small ranges of both
    columns, which Parquet readers skip by. The number of files is the greatest power of two
    within ``n_files``. Rows without a value go with the smallest.
    """
    df = read_table(spark, target, fmt)
    used_bits = int(math.log2(max(1, n_files)))
    bits = (used_bits + 1) // 2 + 2
    cell = F.lit(0)
    for place, column in zip((1, 0), columns, strict=True):
        kind = df.schema[column].dataType
        cuts = F.array(*[F.lit(cut).cast(kind) for cut in _cuts(df, column, 1 << bits)]).cast(ArrayType(kind))
        part = _range_number(F.col(column), cuts)
        for bit in range(bits):
            cell = cell.bitwiseOR(F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), 2 * bit + place))
    placed = df.withColumn("_cell", cell).withColumn("_file", F.shiftright("_cell", 2 * bits - used_bits))
    dealt = placed.repartitionById(1 << used_bits, "_file").sortWithinPartitions("_cell")
    write_table(dealt.drop("_cell", "_file"), target, fmt)


def verify_write(spark: SparkSession, tables: dict[str, str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read stored tables back: the row count of each and their total."""
    from functools import reduce

    parts = [
        read_table(spark, path, fmt)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    total = counts.agg(F.sum("row_count").alias("row_count")).select(
        F.lit("total").alias("table_name"), "row_count"
    )
    return counts.unionByName(total)


BRONZE_STATUS_STORED = [STORED_STATUS_NAMES.get(c, c) for c in schemas.BRONZE_STATUS_COLUMNS]
