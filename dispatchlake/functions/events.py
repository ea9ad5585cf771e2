"""Order-status event rules: names, categories, priorities and business hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlake.functions import rules

# Status name (after proper-casing) to lifecycle category; anything else is Unknown.
STATUS_CATEGORIES = [
    (["Order Placed", "In Analysis", "Accepted"], "Initial"),
    (["Preparing", "Ready For Pickup", "Picked Up"], "Preparation"),
    (["Out For Delivery"], "Delivery"),
    (["Delivered", "Completed"], "Final"),
]
# Status name to priority; anything else is Low.
STATUS_PRIORITIES = [
    (["Order Placed", "Delivered"], "High"),
    (["Preparing", "Out For Delivery"], "Medium"),
]
# Business hours: event hours 9 through 18 (up to 18:59:59) on any day.
BUSINESS_HOURS = (9, 18)
# Quality scores: valid, missing event time, other.
SCORE_VALID, SCORE_NO_TIME, SCORE_OTHER = 100, 70, 90


def status_category(name: Column) -> Column:
    return rules.lookup(name, STATUS_CATEGORIES, "Unknown")


def status_priority(name: Column) -> Column:
    return rules.lookup(name, STATUS_PRIORITIES, "Low")


def is_business_hours(ts: Column) -> Column:
    return F.coalesce(F.hour(ts).between(*BUSINESS_HOURS), F.lit(False))


def is_valid(order_id: Column, name: Column, ts: Column) -> Column:
    return rules.all_known(order_id.isNotNull(), name.isNotNull(), ts.isNotNull())


def quality_score(valid: Column, ts: Column) -> Column:
    return rules.first_match(
        [(valid, SCORE_VALID), (ts.isNull(), SCORE_NO_TIME)], SCORE_OTHER
    ).cast("int")
