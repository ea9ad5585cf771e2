"""Builders for the recurring shapes of the silver rules.

Every rule list is *first match wins*. A NULL input matches no condition and
falls to the ``otherwise`` value, which is what the silver rules intend
(a NULL amount is Premium, a NULL hour is Night). Thresholds and labels are
arguments so that a data team can retune them without touching the builders.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Sequence[tuple[Column, object]], otherwise: object) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE otherwise END``."""
    expr = None
    for condition, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    otherwise = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return otherwise if expr is None else expr.otherwise(otherwise)


def upper_bands(col: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first inclusive upper bound the value does not exceed."""
    return first_match([(col <= bound, label) for bound, label in bands], otherwise)


def ranges(col: Column, spans: Sequence[tuple[float, float, str]], otherwise: str) -> Column:
    """Label by the first inclusive ``[low, high]`` span holding the value."""
    return first_match([(col.between(lo, hi), label) for lo, hi, label in spans], otherwise)


def lookup(col: Column, groups: Sequence[tuple[Iterable[str], str]], otherwise: str) -> Column:
    """Label by the first group of exact values containing the value."""
    return first_match([(col.isin(list(values)), label) for values, label in groups], otherwise)


def keyword_label(col: Column, keywords: Sequence[tuple[str, str]], otherwise: Column) -> Column:
    """Label by the first keyword the text contains."""
    return first_match([(col.contains(word), label) for word, label in keywords], otherwise)


def all_known(*predicates: Column) -> Column:
    """Conjunction that is false, never NULL, when any input is unknown."""
    expr = predicates[0]
    for predicate in predicates[1:]:
        expr = expr & predicate
    return F.coalesce(expr, F.lit(False))
