"""Courier identity clusters: ids linked through a shared licence or phone.

Two courier ids are linked when any of their records share a licence
(trimmed, lower-cased, non-empty) or the same phone digits (at least ten).
Clusters are the connected components of these links.

The links are never expanded into all pairs of a shared value: every id is
joined only to the smallest id holding the same value (a star per value),
which keeps the edge count linear in the number of (id, value) pairs even
when one value is shared by very many ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.common import digits_only
from dispatchlake.operators.components import connected_components

MIN_PHONE_DIGITS = 10


def link_keys(bronze_drivers: DataFrame) -> DataFrame:
    """Distinct (driver_id, link value) pairs; values are tagged by kind."""
    ids = bronze_drivers.where(F.col("driver_id").isNotNull())
    licence = F.lower(F.trim(F.col("license_number")))
    digits = digits_only(F.col("phone_number"))
    by_licence = ids.where(licence.isNotNull() & (licence != "")).select(
        "driver_id", F.concat(F.lit("licence:"), licence).alias("link")
    )
    by_phone = ids.where(F.length(digits) >= MIN_PHONE_DIGITS).select(
        "driver_id", F.concat(F.lit("phone:"), digits).alias("link")
    )
    return by_licence.unionByName(by_phone).distinct()


def star_links(keys: DataFrame) -> DataFrame:
    """Links (src, dst) from each id to the smallest id sharing a value."""
    roots = keys.groupBy("link").agg(F.min("driver_id").alias("dst"))
    return keys.join(roots, "link").select(F.col("driver_id").alias("src"), "dst")


def identity_clusters(bronze_drivers: DataFrame) -> DataFrame:
    """One row per non-NULL courier id: its cluster (smallest id) and cluster size."""
    nodes = bronze_drivers.where(F.col("driver_id").isNotNull()).select("driver_id").distinct()
    components = connected_components(star_links(link_keys(bronze_drivers)))
    labels = nodes.join(components, F.col("driver_id") == F.col("node"), "left").select(
        F.col("driver_id").alias("node"), F.coalesce("component", "driver_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .select(
            F.col("node").alias("driver_id"),
            F.col("label").alias("cluster_id"),
            F.col("cluster_size"),
        )
        .orderBy("driver_id")
    )
