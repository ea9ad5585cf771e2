"""Joins of large texts with few keys that move only the rows concerned.

The keys are hashed into a fixed number of buckets. The set of occupied buckets has a
known size at any scale and is broadcast; it lets through every row that may match and
few others, and only those rows are shuffled for the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 19


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def _occupied(keys: DataFrame, key: str) -> DataFrame:
    return F.broadcast(keys.where(F.col(key).isNotNull()).select(_bucket(F.col(key)).alias("_bucket")).distinct())


def likely_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose key is among the keys, and a few others."""
    occupied = _occupied(keys, key)
    return df.join(occupied, _bucket(df[key]) == occupied["_bucket"], "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among the keys; rows without key stay."""
    occupied = _occupied(keys, key)
    apart = df.join(occupied, _bucket(df[key]) == occupied["_bucket"], "left_anti")
    wanted = keys.select(F.col(key).alias("_key"))
    close = likely_rows(df, keys, key)
    return apart.unionByName(close.join(wanted, close[key] == wanted["_key"], "left_anti"))


def with_few(df: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """A left join with a table that matches few rows; ``few`` has one row per key.

    Rows that cannot match pass by without being moved, with NULL in the new columns.
    """
    added = [field for field in few.schema if field.name != key]
    occupied = _occupied(few, key)
    apart = df.join(occupied, _bucket(df[key]) == occupied["_bucket"], "left_anti")
    apart = apart.withColumns({field.name: F.lit(None).cast(field.dataType) for field in added})
    return apart.unionByName(likely_rows(df, few, key).join(few, key, "left"))
