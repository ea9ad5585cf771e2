"""Plan shape: silver builders stay narrow and JVM-side; reports prune the scan."""

import contextlib
import io

from pyspark.sql import functions as F

from dispatchlake.operators import reports, silver
from dispatchlake.plans.layers import layers

NOW = "2025-06-01 00:00:00"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_builders_have_no_exchange_or_python(spark, data_dir):
    lay = layers(spark, str(data_dir / "sf0.001"), now=NOW, load_time=NOW)
    for df in (lay.silver_drivers, lay.silver_orders, lay.silver_status):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_resolved_orders_read_the_feed_once(spark, data_dir):
    lay = layers(spark, str(data_dir / "sf0.001"), now=NOW, load_time=NOW)
    text = plan_text(silver.silver_orders(lay.bronze_orders, NOW, drivers=lay.bronze_drivers))
    assert "EvalPython" not in text
    assert "Union" not in text and text.count("order_feed.parquet") == 1


def test_report_prunes_and_pushes_down(spark, data_dir):
    lay = layers(spark, str(data_dir / "sf0.001"), now=NOW, load_time=NOW)
    text = plan_text(reports.order_value_distribution(lay.silver_orders))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "restaurant_key" not in scan and "payment_key" not in scan
    assert "HashAggregate" in text
    text = plan_text(lay.bronze_orders.where(F.col("order_id").isNotNull()).select("order_id"))
    assert "PushedFilters: [IsNotNull(order_id)]" in text
