"""What was true when: versions of courier records, and orders joined to them.

A courier sends a new record when something changes, but also repeats old ones. Records
are put in order of emission; one that differs from the record before it opens a new
version, which holds until the next. :func:`as_of` joins rows to the version that held at
their own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions import clock
from dispatchlake.functions.common import emission_time
from dispatchlake.operators import silver
from dispatchlake.operators.sequences import previous_in_order
from dispatchlake.sources import feeds

#: A courier's new version begins when one of these changes.
TRACKED = [
    "full_name", "phone_number", "vehicle_type", "vehicle_make", "vehicle_model", "vehicle_year", "city", "country",
    "license_number",
]


def driver_history(feed: DataFrame, landing: DataFrame, now: clock.TimeLike = None) -> DataFrame:
    """One row per version of each courier, with the time span in which it held.

    Records without a courier id are left out. Records without a readable emission time
    come first. Of a courier's records of one time only one counts: that of the file that
    landed last, then of the greatest file name, uuid and values.
    """
    files = landing.select(F.col("file_path").alias("source_file"), "arrived_at").dropDuplicates(["source_file"])
    typed = feeds.apply_schema(feed, feeds.with_file(schemas.DRIVER_RAW))
    records = silver.silver_drivers(typed, now, keep=("dt_current_timestamp", "uuid", "source_file"))
    records = records.where(F.col("driver_id").isNotNull()).join(files, "source_file", "left")
    best = F.max(F.struct("arrived_at", "source_file", "uuid", F.struct(*TRACKED).alias("state")))
    states = (
        records.groupBy("driver_id", emission_time(F.col("dt_current_timestamp")).alias("valid_from"))
        .agg(best["state"].alias("state"))
        # Read for first records and for changes: kept from being computed twice.
        .checkpoint()
    )
    first = states.groupBy("driver_id").agg(F.min(F.struct("valid_from", "state")).alias("f")).select("driver_id", "f.*")
    followed = previous_in_order(states, "driver_id", ["valid_from"], ["state"], F.date_trunc("month", "valid_from"))
    changed = followed.where(~F.col("state").eqNullSafe(F.col("prev_state"))).select("driver_id", "valid_from", "state")
    versions = Window.partitionBy("driver_id").orderBy(F.col("valid_from").asc_nulls_first())
    following = F.lead("valid_from").over(versions)
    return (
        first.unionByName(changed)
        .select("driver_id", "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"), "state.*")
    )


def as_of(rows: DataFrame, history: DataFrame, key: str, time: str, columns: dict[str, Column]) -> DataFrame:
    """Every row with the version of its key that held at its time.

    Rows older than the first version take that one. ``columns`` are expressions over the
    version; they are NULL, and ``has_version`` is false, for rows without key, time or
    version. Each row comes back once. Rows are joined on the key, so that adaptive
    execution can split a key that holds a large share of them; rows that cannot match
    stay out of the join.
    """
    is_first = F.row_number().over(Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())) == 1
    versions = history.select(
        F.col(key).alias("_key"),
        F.when(~is_first, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
        F.struct(*[expression.alias(name) for name, expression in columns.items()]).alias("_version"),
    )
    complete = F.col(key).isNotNull() & F.col(time).isNotNull()
    held = (
        (F.col(key) == F.col("_key"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col(time)))
        & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    )
    matched = rows.where(complete).join(versions, held, "left").select(*rows.columns, "_version")
    rest = rows.where(~complete).withColumn("_version", F.lit(None).cast(versions.schema["_version"].dataType))
    joined = matched.unionByName(rest)
    return joined.select(*rows.columns, F.col("_version").isNotNull().alias("has_version"), "_version.*")
