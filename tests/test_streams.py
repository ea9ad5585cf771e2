"""Incremental file streams. The order records are made up."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from dispatchlake.streaming import files


def land(folder, name, order_id, age_days=0):
    path = folder / name
    path.write_text(json.dumps({"order_id": order_id, "total_amount": 1.5}) + "\n")
    then = time.time() - age_days * 86400
    os.utime(path, (then, then))


def test_a_file_of_any_age_arrives_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    places = [str(tmp_path / name) for name in ("bronze", "checkpoint")]
    land(landing, "new.jsonl", "a")
    files.stream_orders_to_bronze(spark, str(landing), *places)
    land(landing, "old.jsonl", "b", age_days=20)
    for _ in range(2):
        files.stream_orders_to_bronze(spark, str(landing), *places)
    rows = files.read_batched(spark, places[0]).select("order_id").collect()
    assert sorted(r.order_id for r in rows) == ["a", "b"]


def test_a_new_checkpoint_keeps_what_was_written(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land(landing, "first.jsonl", "a")
    files.stream_orders_to_bronze(spark, str(landing), str(tmp_path / "bronze"), str(tmp_path / "one"))
    (tmp_path / "later").mkdir()
    land(tmp_path / "later", "second.jsonl", "b")
    rows = files.stream_orders_to_bronze(spark, str(tmp_path / "later"), str(tmp_path / "bronze"), str(tmp_path / "two"))
    assert sorted(r.order_id for r in rows.select("order_id").collect()) == ["a", "b"]


@pytest.mark.parametrize(
    ("run", "times"),
    [(files.stream_orders_to_bronze, ["load_dts"]), (files.stream_orders_to_silver, ["created_at", "updated_at", "silver_load_timestamp"])],
)
def test_order_rows_carry_the_start_of_their_batch(spark, tmp_path, run, times):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("a", "b"):
        land(landing, f"{name}.jsonl", name, age_days=name == "a")
    rows = run(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"), max_files=1)
    found = rows.select("order_id", *[F.unix_micros(c) for c in times]).orderBy("order_id").collect()
    starts = [json.loads((tmp_path / f"checkpoint/offsets/{n}").read_text().splitlines()[1])["batchTimestampMs"] for n in range(2)]
    assert [tuple(r) for r in found] == [(name, *[start * 1000] * len(times)) for name, start in zip("ab", starts)]


@pytest.mark.parametrize("run", [files.stream_latest_status, files.stream_status_counts_hourly])
def test_small_batches_take_few_tasks_and_files(spark, tmp_path, run):
    # Made-up events: one per order, within two hours.
    landing, before = tmp_path / "landing", spark.conf.get("spark.sql.shuffle.partitions")
    landing.mkdir()
    for part in range(2):
        events = [
            {"status_id": 1, "order_identifier": f"o-{part}-{i}", "status": {"status_name": "Accepted", "timestamp": 1.7449945e12 + i * 36000}}
            for i in range(100)
        ]
        (landing / f"{part}.jsonl").write_text("\n".join(map(json.dumps, events)))
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = run(spark, [str(landing)], str(tmp_path / "table"), str(tmp_path / "checkpoint"), max_files=1).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r.event_count for r in rows) == 200
    batches = {p.parent for p in (tmp_path / "table").rglob("*.parquet")}
    assert len(batches) >= 2
    assert all(len(list(b.glob("*.parquet"))) <= spark.sparkContext.defaultParallelism for b in batches)
