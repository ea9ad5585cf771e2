"""Tables by catalog name: readers and failed writes during a replacement, schemas, layouts."""

import uuid

import pytest
from pyspark.sql import functions as F

from dispatchlake.plans import refresh
from dispatchlake.plans.layers import layers
from dispatchlake.sources import tables


@pytest.fixture
def database(spark, tmp_path):
    return tables.create_database(spark, f"db_{uuid.uuid4().hex[:8]}", str(tmp_path / "warehouse"))


def fail_on(row):
    """A column that breaks the write when it reaches a row."""
    return F.when(F.col("id") == row, F.raise_error(F.lit("stopped"))).otherwise(F.lit("x"))


@pytest.mark.parametrize("named", [True, False])
def test_a_replacement_shows_old_rows_until_it_is_complete(spark, database, tmp_path, monkeypatch, named):
    target = f"{database}.t" if named else str(tmp_path / "t")
    tables.write_table(spark.range(40), target)
    count = lambda: tables.read_table(spark, target).count()
    with pytest.raises(Exception, match="stopped"):
        tables.rewrite_table(spark, target, lambda df: df.withColumn("new", fail_on(39)))
    assert count() == 40 and tables.read_table(spark, target).columns == ["id"]
    seen = []
    steps = ["_write_new", "_publish" if named else "_rename"]
    with monkeypatch.context() as patched:
        for name in steps:
            step = getattr(tables, name)
            patched.setattr(tables, name, lambda *args, step=step: (seen.append(count()), step(*args))[1] if named or not seen else step(*args))
        tables.rewrite_table(spark, target, lambda df: df.where("id < 7").withColumn("new", F.lit(1)))
    assert set(seen) == {40}
    assert count() == 7 and tables.read_table(spark, target).columns == ["id", "new"]
    if named:
        assert len(tables.unused_versions(spark, target)) == 2


def test_a_reader_keeps_the_rows_it_began_with(spark, database):
    target = f"{database}.t"
    tables.write_table(spark.range(40), target)
    reader = tables.read_table(spark, target)
    tables.write_table(spark.range(7).withColumn("other", F.lit("a")), target)
    assert reader.count() == 40 and tables.read_table(spark, target).count() == 7


def test_a_failed_move_puts_the_old_folder_back(spark, tmp_path, monkeypatch):
    path, moves = str(tmp_path / "t"), []
    tables.write_table(spark.range(40), path)

    def second_fails(session, src, dst, rename=tables._rename):
        moves.append(src)
        if len(moves) == 2:
            raise OSError("no space")
        rename(session, src, dst)

    monkeypatch.setattr(tables, "_rename", second_fails)
    with pytest.raises(OSError):
        tables.rewrite_table(spark, path, lambda df: df.limit(1))
    assert tables.read_table(spark, path).count() == 40


def test_appends_and_new_columns(spark, database):
    target = f"{database}.t"
    old = spark.range(3).withColumn("status.name", F.lit("a"))
    tables.write_evolving(old, target, "merge")
    tables.write_table(old, target, mode="append")
    tables.write_evolving(old.withColumn("eta", F.lit(5)), target, "merge")
    rows = tables.read_table(spark, target)
    assert rows.columns == ["id", "status.name", "eta"]
    assert rows.count() == 9 and rows.where("eta = 5").count() == 3 and rows.where("`status.name` = 'a'").count() == 9


def test_days_have_their_own_folders(spark, database):
    target = f"{database}.t"
    rows = spark.range(100).select(F.expr("if(id % 5 = 0, null, date_add(date'2025-01-01', cast(id % 5 as int)))").alias("day"), "id")
    tables.write_partitioned(rows, target, "day")
    stored = tables.read_table(spark, target)
    assert stored.dtypes == rows.dtypes and stored.count() == 100 and stored.where("day is null").count() == 20
    one_day = stored.where("day = '2025-01-02'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == 20 and "PartitionFilters: [isnotnull(day" in plan
    for few in (rows.where("day is null"), rows.limit(0)):
        tables.write_partitioned(few, target, "day")
        stored = tables.read_table(spark, target)
        assert stored.dtypes == rows.dtypes and stored.count() == few.count()


def test_silver_catalog_equals_the_layers(spark, database, data_dir):
    lay = layers(spark, str(data_dir / "odd"))
    for name, df in (("drivers", lay.bronze_drivers), ("orders", lay.bronze_orders), ("status", tables.stored_status_names(lay.bronze_status))):
        tables.write_table(df, f"{database}.bronze_{name}")
    first = refresh.refresh_silver_catalog(spark, database, lay.now).collect()
    assert first == refresh.refresh_silver_catalog(spark, database, lay.now).collect()
    for name, built in (("silver_drivers", lay.silver_drivers), ("silver_orders", lay.silver_orders_resolved), ("silver_status", lay.silver_status)):
        stored = tables.read_table(spark, f"{database}.{name}")
        assert stored.dtypes == built.dtypes
        assert sorted(stored.collect(), key=repr) == sorted(built.collect(), key=repr)
        assert sum(r.row_count for r in first if r.table_name == name) == built.count()
    orders = {(r.layout_date): (r.row_count, r.courier_rows) for r in first if r.table_name == "silver_orders"}
    by_day = lay.silver_orders_resolved.groupBy("order_date").agg(F.count("*").alias("n"), F.count("driver_id").alias("c")).collect()
    assert orders == {r.order_date: (r.n, r.c) for r in by_day}
