"""Order rules: keys, money, order time parts, categories and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlake.functions import rules

# Hour spans (inclusive) to time period; every other hour, and NULL, is Night.
TIME_PERIODS = [(6, 11, "Morning"), (12, 17, "Afternoon"), (18, 22, "Evening")]
# Time period to delivery urgency; anything else is Medium.
URGENCY = [(["Night"], "Low"), (["Morning", "Afternoon"], "High")]
# Amount upper bounds (inclusive) to value category; above, or NULL, is Premium.
VALUE_BANDS = [(20, "Low"), (50, "Medium"), (100, "High")]
# Amount upper bounds (inclusive) to size category; above, or NULL, is Large.
SIZE_BANDS = [(30, "Small"), (80, "Medium")]
# Quality scores: valid, missing courier, non-positive amount, other.
SCORE_VALID, SCORE_NO_DRIVER, SCORE_BAD_AMOUNT, SCORE_OTHER = 100, 60, 50, 90


def integer_key(text: Column) -> Column:
    """A courier key written as integer text, as a 32-bit integer; else NULL."""
    return text.try_cast("int")


def money(amount: Column) -> Column:
    """Two-place decimal, half up from the shortest decimal form; NULL if too large."""
    return amount.try_cast("decimal(10,2)")


def time_period(hour: Column) -> Column:
    return rules.ranges(hour, TIME_PERIODS, "Night")


def delivery_urgency(period: Column) -> Column:
    return rules.lookup(period, URGENCY, "Medium")


def value_category(amount: Column) -> Column:
    return rules.upper_bands(amount, VALUE_BANDS, "Premium")


def size_category(amount: Column) -> Column:
    return rules.upper_bands(amount, SIZE_BANDS, "Large")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday; false for an unknown date."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def is_valid(order_id: Column, driver_id: Column, ts: Column, amount: Column) -> Column:
    return rules.all_known(
        order_id.isNotNull(), driver_id.isNotNull(), ts.isNotNull(), amount > 0
    )


def quality_score(valid: Column, driver_id: Column, amount: Column) -> Column:
    return rules.first_match(
        [
            (valid, SCORE_VALID),
            (driver_id.isNull(), SCORE_NO_DRIVER),
            (amount <= 0, SCORE_BAD_AMOUNT),
        ],
        SCORE_OTHER,
    ).cast("int")
