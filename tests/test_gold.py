"""Courier versions, gold orders and order facts against plain loops over the same rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dispatchlake.operators import gold, history
from dispatchlake.plans.layers import layers
from dispatchlake.operators.silver import silver_drivers, silver_orders
from dispatchlake.sources import feeds
from dispatchlake import schemas


def low(value):
    """Sorts NULL below everything."""
    return (value is not None, value)


def emitted(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f") if len(text) == 23 else None
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_versions_follow_the_records(spark, data_dir, name):
    lay = layers(spark, str(data_dir / name))
    typed = feeds.apply_schema(lay.feed("driver_feed"), feeds.with_file(schemas.DRIVER_RAW))
    rows = silver_drivers(typed, lay.now, keep=("dt_current_timestamp", "uuid", "source_file")).where("driver_id is not null").collect()
    arrived = {r.file_path: r.arrived_at for r in lay.feed("landing_files").collect()}
    per_time = defaultdict(dict)
    for r in rows:
        state, time = tuple(r[c] for c in history.TRACKED), emitted(r.dt_current_timestamp)
        rank = [low(v) for v in (arrived.get(r.source_file), r.source_file, r.uuid, *state)]
        per_time[r.driver_id][time] = max(per_time[r.driver_id].get(time, ([], None)), (rank, state))
    expected = []
    for driver, records in per_time.items():
        versions, before = [], None
        for time in sorted(records, key=low):
            state = records[time][1]
            if not versions or state != before:
                versions.append((time, state))
            before = state
        for (start, state), after in zip(versions, [*versions[1:], None], strict=True):
            expected.append((driver, start, after and after[0], after is None, *state))
    found = [tuple(r) for r in lay.driver_history.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len({row[0] for row in found}) == sum(row[3] for row in found) < len(found)
    again = history.driver_history(lay.feed("driver_feed").unionByName(lay.feed("driver_feed")), lay.feed("landing_files"), lay.now)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(expected, key=repr)


def test_gold_orders_equal_a_loop(spark, data_dir):
    lay = layers(spark, str(data_dir / "odd"))
    events = defaultdict(list)
    for e in lay.silver_status.where("order_id is not null").collect():
        events[e.order_id].append(e)
    orders = defaultdict(list)
    for o in silver_orders(lay.bronze_orders, lay.now, lay.bronze_drivers, keep=("dt_current_timestamp",)).where("order_id is not null").collect():
        orders[o.order_id].append(o)
    found = {r.order_id: r for r in lay.gold_orders.collect()}
    assert set(found) == set(orders)
    for order_id, emissions in orders.items():
        described = ("total_amount", "order_datetime", "driver_id", "user_key", "restaurant_key")
        last = max(emissions, key=lambda o: [low(v) for v in (emitted(o.dt_current_timestamp), *(o[c] for c in described))])
        row = found[order_id]
        assert row.emissions == len(emissions) and all(row[c] == last[c] for c in (*described, "is_valid"))
        for column, stage in gold.MILESTONES.items():
            times = [e.status_datetime for e in events[order_id] if e.is_valid and e.status_name == stage]
            assert row[column] == min(times, default=None)
        timed = [e for e in events[order_id] if e.status_datetime]
        current = max(timed, key=lambda e: [low(e[c]) for c in ("status_datetime", "status_id", "status_name")], default=None)
        assert row.current_status == (current and current.status_name)


def test_rows_meet_the_version_of_their_time(spark):
    rng, day = random.Random(2), lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    versions = []
    for key in range(1, 30):
        cuts = sorted(rng.sample(range(100), rng.randrange(0, 6)))
        starts = [None if rng.random() < 0.3 and i == 0 else day(cut) for i, cut in enumerate(cuts)]
        versions += [(key, a, b, f"{key}:{i}") for i, (a, b) in enumerate(zip(starts, [*starts[1:], None], strict=False))]
    # One courier has a third of all orders.
    rows = [(i, rng.choice([None, 7, 7, 7, *range(1, 32)]) if i % 3 else 7, rng.choice([None, day(rng.randrange(-5, 105))])) for i in range(900)]
    found = history.as_of(
        spark.createDataFrame(rows, "id long, courier long, at timestamp"),
        spark.createDataFrame(versions, "courier long, valid_from timestamp, valid_to timestamp, label string"),
        "courier", "at", {"label": F.col("label"), "since": F.col("valid_from")},
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        own = [v for v in versions if v[0] == r.courier]
        held = [v for v in own if r.at and (v[1] is None or v[1] <= r.at) and (v[2] is None or r.at < v[2])] or (own[:1] if r.at else [])
        expected = (True, held[0][3], held[0][1]) if held else (False, None, None)
        assert (r.has_version, r.label, r.since) == expected


def test_facts_keep_every_order_once(spark, data_dir):
    lay = layers(spark, str(data_dir / "odd"))
    facts = gold.order_facts(lay.gold_orders, lay.driver_history).collect()
    assert sorted(f.order_id for f in facts) == sorted(r.order_id for r in lay.gold_orders.select("order_id").collect())
    couriers = {r.driver_id for r in lay.driver_history.select("driver_id").collect()}
    assert all(f.has_version == (f.driver_id in couriers and f.order_datetime is not None) for f in facts)
