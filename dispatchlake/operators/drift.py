"""Whether newly landed files look like the earlier ones, from small stored summaries.

Each file is read once and leaves a KLL sketch of its measured values, which knows every
value's rank to well under one percent. Sketches merge, so that all earlier files together
are one sketch again, and a new file is compared with it without reading them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The value that is watched in each feed.
MEASURES = {"drivers": "vehicle_year", "orders": "total_amount", "status": "status_id"}
SKETCH_SIZE = 1000
#: Both distributions are compared at so many of each one's values.
COMPARED_VALUES = 200


def file_summaries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values and the sketch of the watched value per feed and file."""
    parts = []
    for feed, df in feeds.items():
        number = F.col(MEASURES[feed]).cast("double")
        value = F.when(~F.isnan(number), number)
        parts.append(
            df.select(F.lit(feed).alias("feed"), F.col("source_file").alias("file_path"), value.alias("value"))
            .groupBy("feed", "file_path")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("value").isNull()).alias("missing_count"),
                F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_drift(summaries: DataFrame, landing: DataFrame) -> DataFrame:
    """Each listed file against all files of its feed that landed before it.

    ``drift`` is the largest difference between the shares of both that lie at or below any
    number: 0 for equal distributions, 1 for ones that do not overlap. It is NULL where either
    side has no value, and ``median_value`` where the file has none.
    """
    files = landing.select("file_path", "arrived_at").dropDuplicates(["file_path"])
    earlier = Window.partitionBy("feed").orderBy("arrived_at", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    values = F.col("row_count") - F.col("missing_count")
    rows = summaries.join(files, "file_path").withColumns({
        "n_values": values,
        "before": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(earlier),
        "n_before": F.coalesce(F.sum(values).over(earlier), F.lit(0)),
    })
    comparable = (F.col("n_values") > 0) & (F.col("n_before") > 0)
    ranks = F.array(*[F.lit(i / COMPARED_VALUES) for i in range(1, COMPARED_VALUES + 1)])
    sides = {side: F.when(comparable, F.kll_sketch_get_quantile_double(side, ranks)) for side in ("sketch", "before")}
    median = F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    # Stored, so that the values are not taken from the sketches again for every comparison.
    rows = rows.withColumn("median_value", median).withColumns(sides).drop("n_values", "n_before").checkpoint()

    def share(side: str, number: Column) -> Column:
        return F.size(F.filter(side, lambda value: value <= number)) / COMPARED_VALUES

    numbers = F.array_distinct(F.concat("sketch", "before"))
    drift = F.array_max(F.transform(numbers, lambda number: F.abs(share("sketch", number) - share("before", number))))
    return rows.select(
        "feed", "file_path", "arrived_at", "row_count", "missing_count", "median_value", drift.alias("drift")
    ).orderBy("feed", "file_path")
