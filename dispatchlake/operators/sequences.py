"""Previous row within a key, in a total order, without one task per key.

A plain ``lag`` over a key puts all its rows in one task, and one order of a
replaying producer holds a large share of all status events. Keys that a task can
take whole, nearly all of them, are left in one piece. For the others ``lag`` runs
within each key *and hour*, and the first row of an hour takes its predecessor
from the last row of the key's previous hour that has any; those hours are found
from one summary row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that a task sorts without trouble.
TASK_ROWS = 1_000_000
# Keys are counted in this many groups, so that the counts stay small however many keys there are.
KEY_GROUPS = 1 << 14


def previous_in_order(
    df: DataFrame, key: str, order_cols: list[str], carry_cols: list[str], stretch: Column, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Rows that have a predecessor within their ``key``, with ``prev_<c>`` columns.

    Rows are ordered by ``order_cols`` ascending, NULLs first; NULL keys form one
    key. ``stretch`` must not descend in that order: it is the hour, or whatever else
    cuts a key of more than ``task_rows`` rows into parts that a task can take. Rows with
    equal sort keys follow each other, so ties pair with each other.
    """
    group = F.pmod(F.hash(key), F.lit(KEY_GROUPS))
    # No key has more rows than its group.
    large = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > task_rows)
    rows = df.join(F.broadcast(large.select("_group")), group == F.col("_group"), "left")
    rows = rows.withColumn("_cut", F.col("_group").isNotNull()).withColumn("_stretch", F.when(F.col("_cut"), stretch))
    within = Window.partitionBy(key, "_cut", "_stretch").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    before = {f"prev_{c}": F.lag(c).over(within) for c in carry_cols}
    placed = rows.withColumns({"_first": F.row_number().over(within) == 1} | before)
    # The greatest row of a stretch is its last one: structs compare field by field, NULLs first.
    last = F.max(F.struct(F.struct(*order_cols).alias("_row"), F.struct(*carry_cols).alias("_kept")))["_kept"]
    ends = rows.where("_cut").groupBy(key, "_stretch").agg(last.alias("_last"))
    stretches = Window.partitionBy(key).orderBy(F.col("_stretch").asc_nulls_first())
    ends = ends.select(
        F.col(key).alias("_key"),
        F.col("_stretch").alias("_at"),
        F.lag("_last").over(stretches).alias("_end"),
    ).where(F.col("_end").isNotNull())
    matched = placed.where("_cut AND _first").join(
        ends, F.col(key).eqNullSafe(F.col("_key")) & F.col("_stretch").eqNullSafe(F.col("_at"))
    )
    return placed.where("NOT _first").select(*df.columns, *before).unionByName(
        matched.select(*df.columns, *[F.col(f"_end.{c}").alias(f"prev_{c}") for c in carry_cols])
    )
