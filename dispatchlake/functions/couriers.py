"""Courier (driver) rules: cleansing, validation, scoring and enrichment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlake.functions import rules
from dispatchlake.functions.common import digits_only, proper_case

# Keywords searched in the upper-cased raw vehicle type, first match wins.
VEHICLE_KEYWORDS = [("BIKE", "Motorcycle"), ("CAR", "Car"), ("MOTOR", "Motorcycle")]
# Vehicle type to vehicle category.
VEHICLE_CATEGORIES = [(["Car"], "Four Wheeler"), (["Motorcycle"], "Two Wheeler")]
# Vehicle age upper bounds (years, inclusive) to experience level; else Veteran.
EXPERIENCE_BANDS = [(3, "New Vehicle"), (10, "Experienced")]
# Accepted vehicle age range for a valid courier, and the minimum phone digits.
VALID_AGE = (0, 50)
MIN_PHONE_DIGITS = 10
# Quality scores: valid, missing phone, old vehicle (age above the bound), other.
SCORE_VALID, SCORE_NO_PHONE, SCORE_OLD_VEHICLE, SCORE_OTHER = 100, 70, 80, 90
OLD_VEHICLE_AGE = 30


def person_names(first: Column, last: Column) -> dict[str, Column]:
    """Trimmed, proper-cased names; ``full_name`` is NULL if either part is."""
    first_clean = proper_case(first)
    last_clean = proper_case(last)
    return {
        "first_name": first_clean,
        "last_name": last_clean,
        "full_name": F.concat(first_clean, F.lit(" "), last_clean),
    }


def vehicle_type(raw: Column) -> Column:
    """Normalise free-text vehicle types; unknown types are proper-cased as is."""
    return rules.keyword_label(F.upper(raw), VEHICLE_KEYWORDS, F.initcap(raw))


def vehicle_age_years(vehicle_year: Column, now: Column) -> Column:
    """Current year minus model year; negative for future model years."""
    return F.year(now).cast("bigint") - vehicle_year


def format_phone(digits: Column) -> Column:
    """Eleven digits become ``(DD) DDDDD-DDDD``; other lengths stay bare digits."""
    return F.when(
        F.length(digits) == 11,
        F.concat(
            F.lit("("),
            F.substring(digits, 1, 2),
            F.lit(") "),
            F.substring(digits, 3, 5),
            F.lit("-"),
            F.substring(digits, 8, 4),
        ),
    ).otherwise(digits)


def is_valid(driver_id: Column, full_name: Column, digits: Column, age: Column) -> Column:
    return rules.all_known(
        driver_id.isNotNull(),
        full_name.isNotNull(),
        full_name != "",
        F.length(digits) >= MIN_PHONE_DIGITS,
        age.between(*VALID_AGE),
    )


def quality_score(valid: Column, digits: Column, age: Column) -> Column:
    return rules.first_match(
        [
            (valid, SCORE_VALID),
            (digits.isNull(), SCORE_NO_PHONE),
            (age > OLD_VEHICLE_AGE, SCORE_OLD_VEHICLE),
        ],
        SCORE_OTHER,
    ).cast("int")


def vehicle_category(vtype: Column) -> Column:
    return rules.lookup(vtype, VEHICLE_CATEGORIES, "Other")


def experience_level(age: Column) -> Column:
    return rules.upper_bands(age, EXPERIENCE_BANDS, "Veteran")


def profile_completeness(valid: Column, digits: Column, make: Column, city: Column) -> Column:
    return rules.first_match(
        [
            (valid & digits.isNotNull() & make.isNotNull() & city.isNotNull(), "Complete"),
            (valid, "Partial"),
        ],
        "Incomplete",
    )


def phone_digits(phone: Column) -> Column:
    return digits_only(phone)
