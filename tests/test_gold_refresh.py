"""The refreshed gold table against one built from all rows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchlake.operators import gold
from dispatchlake.plans import gold_refresh, runs
from dispatchlake.plans.layers import layers


def by_id(df):
    return {r.order_id: tuple(r[c] for c in gold.GOLD_ORDER_COLUMNS) for r in df.collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_refresh_in_steps_equals_a_full_build(spark, data_dir, name):
    lay, warehouse = layers(spark, str(data_dir / name)), runs.run_database(spark, "refresh_test")
    places = f"{warehouse}.gold_orders", f"{warehouse}.applied_files"
    latest = lay.feed("landing_files").agg(F.max("arrived_at")).first()[0]
    held = {}
    for until in (latest - dt.timedelta(days=20), latest - dt.timedelta(days=4), None):
        stored = gold_refresh.refresh_gold_orders(lay, *places, until=until)
        later = lay.feed("landing_files").where(F.lit(False) if until is None else F.col("arrived_at") > F.lit(until))
        expected = by_id(lay.of_files(later, within=False).gold_orders)
        assert by_id(stored) == expected
        changes = {r.order_id: r.change for r in stored.collect()}
        assert changes == {
            i: "added" if i not in held else "unchanged" if held[i] == row else "changed" for i, row in expected.items()
        }
        held = expected
    assert held == by_id(lay.gold_orders)
    again = gold_refresh.refresh_gold_orders(lay, *places)
    assert by_id(again) == held and {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}


def test_a_new_courier_record_changes_whom_an_order_names(spark, tmp_path, data_dir):
    """A licence that an order refers to is registered only by a later file."""
    source = layers(spark, str(data_dir / "sf0.001"))
    order = source.feed("order_feed").where("order_id IS NOT NULL").limit(1)
    courier = source.feed("driver_feed").where("driver_id IS NOT NULL").limit(1)
    day = "TIMESTAMP '2025-05-0{} 00:00:00'"
    order.withColumns({"driver_key": F.lit("ZZ0000001"), "source_file": F.lit("a")}).write.parquet(f"{tmp_path}/order_feed.parquet")
    courier.withColumns({"license_number": F.lit("ZZ0000001"), "source_file": F.lit("b")}).write.parquet(f"{tmp_path}/driver_feed.parquet")
    for feed in ("status_feed", "status_lines"):
        source.feed(feed).limit(0).write.parquet(f"{tmp_path}/{feed}.parquet")
    files = [f"SELECT '{name}' AS file_path, '{feed}' AS feed, {day.format(n)} AS arrived_at, 1L AS size_bytes" for name, feed, n in (("a", "orders", 1), ("b", "drivers", 3))]
    spark.sql(" UNION ALL ".join(files)).write.parquet(f"{tmp_path}/landing_files.parquet")
    lay, warehouse = layers(spark, str(tmp_path)), runs.run_database(spark, "refresh_test")
    places = f"{warehouse}.gold_orders", f"{warehouse}.applied_files"
    first = gold_refresh.refresh_gold_orders(lay, *places, until="2025-05-02 00:00:00").first()
    assert (first.driver_id, first.change) == (None, "added")
    second = gold_refresh.refresh_gold_orders(lay, *places).first()
    assert (second.driver_id, second.change) == (courier.first().driver_id, "changed")
