"""Storage jobs: file layout, in-place rewrites, schema evolution, incremental loads."""

import tempfile

from pyspark.sql import functions as F

from dispatchlake.plans import maintenance
from dispatchlake.plans.layers import layers, read_feed
from dispatchlake.sources import feeds, tables


def _fresh():
    return tempfile.mkdtemp(prefix="dispatchlake-t-")


def test_write_sized_files(spark, data_dir):
    bronze = layers(spark, str(data_dir / "sf0.001")).bronze_orders
    out = maintenance.write_sized_files(spark, bronze, f"{_fresh()}/t", n_files=4).collect()
    total = bronze.count()
    assert len(out) == 4
    assert sum(r.row_count for r in out) == total
    assert max(r.row_count for r in out) <= 2 * -(-total // 4)


def test_add_audit_in_place_keeps_rows(spark, data_dir):
    path = f"{_fresh()}/bronze_status"
    flat = feeds.flat_status(read_feed(spark, str(data_dir / "odd"), "status_feed"))
    tables.write_table(tables.stored_status_names(flat), path)
    out = maintenance.add_audit_in_place(spark, path, "2025-06-01 00:00:00")
    assert out.count() == flat.count()
    assert out.where(F.col("record_source") != "kafka.status").count() == 0
    assert sorted(out.drop("load_dts", "record_source", "ingest_method").collect(), key=repr) == sorted(
        flat.collect(), key=repr
    )


def test_compaction_keeps_rows(spark, data_dir):
    path = f"{_fresh()}/silver_status"
    tables.write_table(layers(spark, str(data_dir / "sf0.001")).silver_status.repartition(20), path)
    stats = maintenance.compact_silver_table(spark, path, 1 << 30).first()
    assert stats.rows_before == stats.rows_after
    assert 1 <= stats.files_after < stats.files_before


def test_schema_change_append(spark, data_dir):
    lines = read_feed(spark, str(data_dir / "odd"), "status_lines")
    out = maintenance.append_with_schema_change(spark, lines, f"{_fresh()}/t", "2025-06-01 00:00:00")
    from dispatchlake.sources.status_lines import parse_lines

    parsed = parse_lines(lines)
    assert out.count() == parsed.where("is_good").count()
    assert out.where(F.col("eta_minutes").isNotNull()).count() == parsed.where("is_good and eta_minutes is not null").count()


def test_incremental_second_run_adds_nothing(spark, data_dir):
    target = f"{_fresh()}/bronze_orders"
    source = read_feed(spark, str(data_dir / "sf0.001"), "order_feed")
    first = maintenance.incremental_orders_load(spark, source, target, "2025-06-02 00:00:00")
    assert first.count() == source.count()
    second = maintenance.incremental_orders_load(spark, source, target, "2025-06-03 00:00:00")
    assert second.count() == 0
    assert tables.read_table(spark, target).count() == source.count()


def test_upsert_batches_equal_one_step(spark, data_dir):
    folder = str(data_dir / "odd")
    feed, landing = read_feed(spark, folder, "driver_feed"), read_feed(spark, folder, "landing_files")
    a, b = _fresh(), _fresh()
    one = maintenance.upsert_current_drivers(spark, feed, landing, f"{a}/t", f"{a}/p").collect()
    many = maintenance.upsert_current_drivers(spark, feed, landing, f"{b}/t", f"{b}/p", files_per_batch=1).collect()
    again = maintenance.upsert_current_drivers(spark, feed, landing, f"{a}/t", f"{a}/p").collect()
    assert one == many == again
    ids = [r.driver_id for r in one]
    assert len(ids) == len(set(ids)) == feed.where("driver_id is not null").select("driver_id").distinct().count()
