"""The ``now`` and load-time parameters of the jobs.

Vehicle age, validity, ``created_at`` and the audit columns depend on the
clock. Every job takes the time as a parameter so reruns are reproducible;
``None`` means the start of the query (Spark folds ``current_timestamp`` into
one constant per query).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | Column | None


def run_time(spark: SparkSession) -> str:
    """The present moment, fixed for all steps of a run.

    As text of the session's zone, since a Python time would pass through this machine's.
    """
    return spark.range(1).select(F.current_timestamp().cast("string")).first()[0]


def as_timestamp(value: TimeLike) -> Column:
    """A timestamp column for a clock parameter; text is read as UTC wall-clock."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))
