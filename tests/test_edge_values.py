"""Values at the edges of the rules, with results worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dispatchlake.functions.common import money_mean_of, parse_timestamp
from dispatchlake.operators import quality, reports
from dispatchlake.operators.identity import identity_clusters
from dispatchlake.sources import tables


def test_only_full_dates_are_times(spark):
    texts = ["2024", "12:30", "2024-05", "n/a", None, "2024-02-30", "2024-05-06", "2024-05-06 07:08:09.5", "2024-05-06T07:08:09Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == [None] * 6 + ["2024-05-06 00:00:00", "2024-05-06 07:08:09.5", "2024-05-06 07:08:09"]


def test_a_mean_is_rounded_once(spark):
    # The quotient is 1.0000004996..., which lies below the half.
    total, count = Decimal("30000014.99"), 30000000
    row = spark.range(1).select(money_mean_of(F.lit(total), F.lit(count)).alias("m")).first()
    assert row.m == Decimal("1.000000")


def test_revenue_is_null_where_no_order_has_events(spark):
    orders = spark.createDataFrame([("a", Decimal("10.00"))], "order_id string, total_amount decimal(10,2)")
    events = spark.createDataFrame([("a", True)], "order_id string, is_business_hours boolean")
    rows = reports.business_hours_split(orders, events).collect()
    assert sorted((r.order_count, r.total_revenue) for r in rows) == [(0, None), (1, Decimal("10.00"))]


def test_sized_files_are_even_and_as_many_as_asked(spark, tmp_path):
    for rows, files in ((4, 4), (3, 3), (10, 4), (0, 0)):
        path = str(tmp_path / f"t{rows}")
        tables.write_sized(spark.range(rows).repartition(4), path, 4)
        counts = [r["count"] for r in spark.read.schema("id long").parquet(path).groupBy(F.input_file_name()).count().collect()]
        assert len(counts) == files and sum(counts) == rows and max(counts, default=0) - min(counts, default=0) <= 1


def test_a_long_chain_of_couriers_is_one_person(spark):
    order = [1, *range(60, 1, -1)]
    rows = [(i, f"L{min(n, m)}", None) for n, i in enumerate(order) for m in (n - 1, n)]
    found = identity_clusters(spark.createDataFrame(rows, "driver_id long, license_number string, phone_number string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(1, 60)}


def test_lineage_counts_rows_and_load_span(spark):
    start = dt.datetime(2025, 5, 1, 10, 0, 59)
    make = lambda source, times: spark.createDataFrame([(source, t, t) for t in times], "data_source string, created_at timestamp, silver_load_timestamp timestamp")
    found = quality.source_lineage(make("a", [start, start + dt.timedelta(seconds=2)]), make("b", [start]), make("c", [])).collect()
    assert sorted((r.data_source, *[v for v in r if isinstance(v, int)]) for r in found) == [("a", 2, 1), ("b", 1, 0)]
