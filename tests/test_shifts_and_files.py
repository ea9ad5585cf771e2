"""Courier shifts, file summaries, clustered files and delivery times against plain readings."""

import datetime as dt
import random
import uuid
from bisect import bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dispatchlake.operators import drift
from dispatchlake.operators.shifts import courier_shifts
from dispatchlake.plans import delivery_eta, maintenance, runs
from dispatchlake.plans.layers import layers
from dispatchlake.sources import tables


def test_shifts_equal_a_loop(spark):
    rng, start = random.Random(5), dt.datetime(2025, 3, 1, 20)
    gaps = [dt.timedelta(0), dt.timedelta(hours=1), dt.timedelta(hours=4), dt.timedelta(hours=4, microseconds=1), dt.timedelta(hours=9)]
    rows = []
    for driver in [1, 2, *[3] * 6]:
        at = start
        for _ in range(80):
            at += rng.choice(gaps)
            rows.append((driver, at, at.date(), Decimal(rng.randrange(1, 999)) / 100, rng.random() < 0.9))
    expected = []
    for driver in (1, 2, 3):
        for at, amount in sorted((r[1], r[3]) for r in rows if r[0] == driver and r[4]):
            if not expected or expected[-1][0] != driver or at - expected[-1][2] > dt.timedelta(hours=4):
                expected.append([driver, at, at, 0, Decimal(0)])
            expected[-1][2:] = [at, expected[-1][3] + 1, expected[-1][4] + amount]
    orders = spark.createDataFrame(rows, "driver_id int, order_datetime timestamp, order_date date, total_amount decimal(10,2), is_valid boolean")
    assert [list(r) for r in courier_shifts(orders).collect()] == expected and len(expected) > 30


def test_drift_within_its_error_and_without_rereading(spark, data_dir, tmp_path):
    lay, store = layers(spark, str(data_dir / "sf0.01")), str(tmp_path / "summaries")
    landed = {"drivers": lay.feed("driver_feed"), "orders": lay.feed("order_feed"), "status": lay.feed("status_feed")}
    listing = lay.feed("landing_files")
    some = {feed: df.where("source_file < 'landing/status/2025-05-10'") for feed, df in landed.items()}
    maintenance.track_load_drift(spark, some, listing, store)
    found = {(r.feed, r.file_path): r for r in maintenance.track_load_drift(spark, landed, listing, store).collect()}
    assert tables.read_table(spark, store).count() == len(found)
    arrived, seen = {r.file_path: r.arrived_at for r in listing.collect()}, 0
    for feed, df in landed.items():
        files = defaultdict(list)
        for name, value in df.select("source_file", F.col(drift.MEASURES[feed]).cast("double")).collect():
            files[name].append(value)
        before = []
        for name in sorted(files, key=lambda f: (arrived[f], f)):
            row, values = found[feed, name], sorted(v for v in files[name] if v is not None and v == v)
            assert (row.row_count, row.missing_count) == (len(files[name]), len(files[name]) - len(values))
            if values:
                low, high = values.index(row.median_value) + 1, bisect_right(values, row.median_value)
                middle, slack = -(-len(values) // 2), max(1, len(values) * 0.02)
                assert low - slack <= middle <= high + slack
            if values and before:
                exact = max(abs(bisect_right(values, x) / len(values) - bisect_right(before, x) / len(before)) for x in {*values, *before})
                assert abs(row.drift - exact) < 0.03
                seen += 1
            else:
                assert row.drift is None
            before = sorted(before + values)
    assert seen > 5


@pytest.mark.parametrize("n_files", [16, 10, 3])
def test_clustered_files_cover_few_days_and_customers(spark, data_dir, tmp_path, n_files):
    database = tables.create_database(spark, f"db_{uuid.uuid4().hex[:8]}", str(tmp_path / "warehouse"))
    orders = layers(spark, str(data_dir / "sf0.01")).silver_orders
    tables.write_table(orders, f"{database}.orders")
    files = maintenance.cluster_orders(spark, f"{database}.orders", n_files).collect()
    assert n_files / 2 <= len(files) <= n_files
    stored = tables.read_table(spark, f"{database}.orders")
    assert stored.exceptAll(orders).isEmpty() and stored.count() == orders.count() == sum(f.row_count for f in files)
    if n_files > 3:
        for column in ("order_date", "user_key"):
            values = [r[0] for r in orders.where(F.col(column).isNotNull()).select(column).distinct().collect()]
            ranges = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
            assert sum(low <= v <= high for v in values for low, high in ranges) / len(values) <= len(files) / 2


def test_tables_smaller_than_their_files(spark, tmp_path):
    for rows in (0, 1, 5):
        path = str(tmp_path / f"t{rows}")
        tables.write_table(spark.range(rows).select("id", F.col("id").cast("string").alias("name")), path)
        tables.cluster_table(spark, path, ("id", "name"), 16)
        assert tables.read_table(spark, path).count() == rows


def test_delivery_times_beat_the_median_on_later_orders(spark, data_dir, tmp_path):
    examples = delivery_eta.delivery_examples(layers(spark, str(data_dir / "sf0.01")).silver_status)
    delivery_eta.train_delivery_eta(examples, str(tmp_path / "model"))
    cutoff = F.to_timestamp(F.lit(delivery_eta.CUTOFF))
    median = examples.where(F.col("delivered_at") < cutoff).agg(F.median("actual_minutes")).first()[0]
    found = delivery_eta.predict_minutes(examples.where(F.col("delivered_at") >= cutoff), str(tmp_path / "model")).collect()
    errors = [abs(r.actual_minutes - r.predicted_minutes) for r in found]
    assert sum(errors) <= 0.8 * sum(abs(r.actual_minutes - median) for r in found) and min(r.predicted_minutes for r in found) >= 0
    with pytest.raises(ValueError):
        delivery_eta.train_delivery_eta(examples, str(tmp_path / "none"), "2020-01-01")


def test_delivery_examples_are_made_once(spark, tmp_path):
    # Made-up events: orders of two days, one before and one after the cutoff.
    rows = []
    for day, start in enumerate(("2025-04-20", "2025-05-10")):
        noon = dt.datetime.fromisoformat(f"{start}T12:00:00+00:00").timestamp() * 1000
        for i in range(20):
            for stage, name in enumerate(("Accepted", "Delivered"), 1):
                rows.append((stage, f"o-{day}-{i}", (name, noon + i * 60000 + (stage - 1) * (30 + i % 3) * 60000), None, "a"))
    status = "status_id bigint, order_identifier string, status struct<status_name string, timestamp double>, dt_current_timestamp string"
    spark.createDataFrame(rows, f"{status}, source_file string").write.parquet(f"{tmp_path}/status_feed.parquet")
    spark.createDataFrame([], "source_file string, line_number bigint, value string").write.parquet(f"{tmp_path}/status_lines.parquet")
    landed = [("a", "status", dt.datetime(2025, 5, 11), 1)]
    listing = spark.createDataFrame(landed, "file_path string, feed string, arrived_at timestamp, size_bytes bigint")
    listing.write.parquet(f"{tmp_path}/landing_files.parquet")
    found = runs.train_delivery_eta(spark, str(tmp_path))
    assert found.count() == 20
    # What comes back reads stored examples, not the events behind them.
    assert not [f for f in found.inputFiles() if "status_feed" in f or "status_lines" in f]
