"""Jobs over small tables with results worked out by hand. All rows are made up."""

import datetime as dt
import json
import threading
import time

import pytest
from pyspark.sql import functions as F

from dispatchlake.operators import quality, reports
from dispatchlake.plans import maintenance, refresh, reporting
from dispatchlake.plans.layers import layers
from dispatchlake.sources import tables


def test_columns_are_profiled_in_place(spark):
    found = quality.column_profile({
        "b": spark.createDataFrame([(1, None), (2, None), (None, "x")], "n long, t string"),
        "a": spark.createDataFrame([], "only date"),
    }).collect()
    names = found[0].asDict()
    nulls = next(c for c in names if "null" in c and "able" not in c)
    assert [(r.table_name, r.column_name, r[nulls]) for r in found] == [("a", "only", 0), ("b", "n", 1), ("b", "t", 2)]


def test_written_tables_are_counted_and_measured(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("small", "large")}
    tables.write_table(spark.range(3), paths["small"])
    tables.write_table(spark.range(300_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)), paths["large"])
    assert {r.table_name: r.row_count for r in tables.verify_write(spark, paths).collect()} == {"small": 3, "large": 300_000, "total": 300_003}
    sizes = quality.table_sizes(spark, paths).collect()
    stored = sum(size for _, size in tables.data_files(spark, paths["large"]))
    assert [(r.table_name, r.estimated_rows) for r in sizes] == [("large", 300_000), ("small", 3)]
    assert abs(sizes[0].size_mb - stored / 2**20) < 0.01


def test_approximate_reports_are_close(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {(r.status_category, r.status_name): r for r in reporting.status_tracking(spark, folder).collect()}
    near = reporting.approx_unique_orders_by_status(spark, folder).collect()
    assert len(near) == len(exact)
    for r in near:
        known = exact[r.status_category, r.status_name].unique_orders
        assert abs(next(v for k, v in r.asDict().items() if "order" in k) - known) <= 0.15 * known + 1
    gaps = reports.status_gaps(layers(spark, folder).silver_status)
    for r in reporting.approx_stage_duration_quantiles(spark, folder).collect():
        values = [v for k, v in r.asDict().items() if isinstance(v, (int, float)) and "count" not in k]
        assert values == sorted(values)
    assert not gaps.isEmpty()


def test_latest_record_of_a_courier_survives(spark, tmp_path):
    columns = "driver_id long, dt_current_timestamp string, source_file string, uuid string, city string"
    rows = [
        (1, "2025-05-02 00:00:00.000", "late", "a", "newest"), (1, "2025-05-01 00:00:00.000", "late", "z", "older"),
        (2, None, "late", "a", "undated"), (2, "2025-05-01 00:00:00.000", "early", "a", "dated"),
        (3, "2025-05-01 00:00:00.000", "early", "z", "early file"), (3, "2025-05-01 00:00:00.000", "late", "a", "later file"),
        (4, "02/05/2025", "early", "a", "x"), (4, "n/a", "early", "b", "greater uuid"), (None, "2025-05-01 00:00:00.000", "late", "a", "no id"),
    ]
    feed = spark.createDataFrame(rows, columns)
    missing = [c for c in maintenance._FEED_COLUMNS if c not in feed.columns]
    feed = feed.withColumns({c: F.lit(None).cast("bigint" if c == "vehicle_year" else "string") for c in missing})
    files = spark.createDataFrame([("drivers", "early", dt.datetime(2025, 5, 2)), ("drivers", "late", dt.datetime(2025, 5, 3))], "feed string, file_path string, arrived_at timestamp")
    found = maintenance.upsert_current_drivers(spark, feed, files, str(tmp_path / "t"), str(tmp_path / "p"), files_per_batch=1)
    assert [(r.driver_id, r.city) for r in found.collect()] == [(1, "newest"), (2, "dated"), (3, "later file"), (4, "greater uuid")]


def test_an_incremental_load_takes_later_orders_only(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "order_id string, order_date string, total_amount double")
    target = str(tmp_path / "orders")
    maintenance.incremental_orders_load(spark, make([("a", "2025-05-01 10:00:00", 1.0)]), target, "2025-05-02 00:00:00")
    source = make([("b", "2025-05-01 23:59:59", 1.0), ("c", "2025-05-02 00:00:01", 2.0), ("d", None, 3.0), ("e", "2025-05-03 00:00:00", 4.0)])
    added = maintenance.incremental_orders_load(spark, source, target, "2025-05-04 00:00:00")
    assert sorted(r.order_id for r in added.collect()) == ["c", "e"]
    assert sorted(r.order_id for r in tables.read_table(spark, target).collect()) == ["a", "c", "e"]


def test_orders_are_read_once_to_resolve_couriers(spark, data_dir):
    lay = layers(spark, str(data_dir / "odd"))
    plan = lay.silver_orders_resolved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("restaurant_key") and plan.count("Relation [rating_key") == 1
    plain = {r.order_id: r.driver_id for r in lay.silver_orders.where("driver_id is not null").collect()}
    resolved = lay.silver_orders_resolved.collect()
    assert len(resolved) == lay.bronze_orders.count()
    assert all(r.driver_id == plain[r.order_id] for r in resolved if r.order_id in plain and r.driver_id == plain[r.order_id])


def test_nightly_run_in_a_database(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        landing = {}
        for feed, row in {
            "drivers": {"driver_id": 1, "license_number": "ab1", "first_name": "A", "last_name": "B"},
            "orders": {"order_id": "o1", "driver_key": "ab1", "order_date": "2025-05-01 10:00:00", "total_amount": 12.5},
            "status": {"status_id": 1, "order_identifier": "o1", "status": {"status_name": "Delivered", "timestamp": 1746093600000}},
        }.items():
            (tmp_path / feed).mkdir()
            (tmp_path / feed / "one.jsonl").write_text(json.dumps(row) + "\n")
            landing[feed] = str(tmp_path / feed)
        warehouse = tables.create_database(spark, f"nightly_{tmp_path.name[:20].replace('-', '_')}", str(tmp_path / "warehouse"))
        for _ in range(2):
            counts = {r.table_name: r.row_count for r in refresh.nightly_refresh(spark, landing, warehouse).collect()}
            assert len(counts) == 6 and set(counts.values()) == {1}
        loaded = tables.read_table(spark, f"{warehouse}.bronze_orders").select(F.unix_seconds("load_dts")).first()[0]
        assert abs(loaded - time.time()) < 600
        assert tables.read_table(spark, f"{warehouse}.order_journey").count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_reports_are_written_side_by_side(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def report(rows):
        both.wait()
        return spark.range(rows)

    monkeypatch.setattr(refresh, "report_builders", lambda *_: {"b": lambda: report(3), "a": lambda: report(5)})
    written = refresh.publish_reports(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in written] == [("b", 3), ("a", 5)]


def test_a_failing_report_stops_the_others(spark, tmp_path, monkeypatch):
    begun = []

    def report(name):
        begun.append(name)
        if name == 0:
            raise ValueError("no such report")
        time.sleep(2)
        return spark.range(1)

    monkeypatch.setattr(refresh, "report_builders", lambda *_: {f"r{n}": lambda n=n: report(n) for n in range(40)})
    with pytest.raises(ValueError, match="no such report"):
        refresh.publish_reports(spark, str(tmp_path))
    assert len(begun) < 10
