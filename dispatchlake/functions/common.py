"""Column helpers shared by several tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first: the report order of weekday summaries.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Smallest and largest epoch milliseconds that still name a valid timestamp
# (0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC).
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


# A full date first; a year or a clock time alone names no moment.
TIMESTAMP_SHAPE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T].*)?\s*$"


def clean_text(col: Column) -> Column:
    """Strip outer spaces (not tabs)."""
    return F.trim(col)


def proper_case(col: Column) -> Column:
    """Each space-separated word: first letter upper, the rest lower."""
    return F.initcap(F.trim(col))


def digits_only(col: Column) -> Column:
    """Remove every character outside 0-9; NULL stays NULL."""
    return F.regexp_replace(col, r"[^0-9]", "")


def parse_timestamp(col: Column) -> Column:
    """Text to timestamp: ``yyyy-MM-dd`` with optional time and fraction, or
    ISO-8601 with ``T`` and ``Z``; anything unreadable becomes NULL."""
    return F.when(col.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(col))


def emission_time(col: Column) -> Column:
    """When a record was emitted: ``yyyy-MM-dd HH:mm:ss.SSS``; other forms give NULL."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))


def epoch_ms_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds (double) to a UTC timestamp, fraction dropped.

    Values outside the timestamp range, NaN and infinities give NULL.
    """
    whole = col.try_cast("bigint")
    return F.when(whole.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(whole))


def weekday_name(col: Column) -> Column:
    """Full English day name of a date or timestamp."""
    return F.date_format(col, "EEEE")


def minutes_crossed(start: Column, end: Column) -> Column:
    """Whole-minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01
    counts as one minute, the way calendar-based date differences count.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return F.unix_micros(end).cast("double") / 1e6 - F.unix_micros(start).cast("double") / 1e6


def truncated_mean(col: Column) -> Column:
    """Mean of an integer column truncated toward zero to a 64-bit integer."""
    return F.avg(col).cast("bigint")


def money_mean(col: Column) -> Column:
    """Mean of a DECIMAL(10,2) column as DECIMAL(14,6), rounded half up."""
    return F.avg(col)


def money_mean_of(total: Column, count: Column) -> Column:
    """Mean from a pre-aggregated sum and count, as DECIMAL(14,6) half up."""
    # At this width the quotient has six places at once, so it is rounded only once.
    return F.when(count > 0, (total.cast("decimal(38,2)") / count).cast("decimal(14,6)"))


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to two places; NULL when whole is 0."""
    scaled = part.cast("decimal(22,2)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(scaled, whole), 2).cast("double")


def ratio2(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half up to two places; NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("decimal(20,0)"), whole), 2).cast("double")
