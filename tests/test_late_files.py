"""Late files and repaired raw lines against plain readings of the same rules. The events are made up."""

import datetime as dt
import json
import random
import uuid

from dispatchlake.operators.landing import late_event_impact
from dispatchlake.plans import maintenance
from dispatchlake.plans.layers import read_feed
from dispatchlake.sources import feeds, status_lines, tables

EVENT = "source_file string, order_id string, status_datetime timestamp, status_id long, status_name string, status_category string"


def test_late_files_equal_a_loop(spark):
    rng, start = random.Random(9), dt.datetime(2025, 5, 1)
    minute = lambda n: start + dt.timedelta(minutes=n)
    files = [(f"f{n:02}", minute(rng.randrange(40) * 180)) for n in range(40)]
    rows = []
    for name, _ in [*files, ("unlisted", None)]:
        around = rng.randrange(8000)
        for _ in range(rng.randrange(0, 12)):
            rows.append((name, rng.choice(["hot", "hot", None, *map(str, range(15))]), rng.choice([None, *[minute(around + rng.randrange(30))] * 5]), rng.choice([None, 1, 2]), "x", None))
    rows += rows[::5]
    expected, latest, newest = [], {}, None
    key = lambda r: tuple((v is not None, v) for v in r[2:])
    for name, arrived in sorted(files, key=lambda f: (f[1], f[0])):
        own = [r for r in rows if r[0] == name and r[1] and r[2]]
        if not own:
            continue
        best = {order: max(key(r) for r in own if r[1] == order) for order in {r[1] for r in own}}
        last = max(r[2] for r in own)
        if newest and newest > last:
            changed = sum(order in latest and event > latest[order] for order, event in best.items())
            expected.append((name, arrived, last, changed, len(best.keys() - latest.keys())))
        latest |= {order: max(event, latest.get(order, event)) for order, event in best.items()}
        newest = max(newest or last, last)
    found = late_event_impact(spark.createDataFrame(rows, EVENT), spark.createDataFrame(files, "file_path string, arrived_at timestamp"))
    assert [tuple(r) for r in found.collect()] == sorted(expected) and len(expected) > 10


def repaired(line):
    """The event that a line holds after the three repairs, or None."""
    def once(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    try:
        event = json.loads(line.removeprefix("﻿"), object_pairs_hook=once)
        if isinstance(event, list):
            (event,) = event
        status = event.get("status") or {}
        time = status.get("timestamp")
        if isinstance(time, str):
            time = json.loads(time) if time == time.strip() else None
            assert number(time)
        assert time is None or number(time)
        assert event.get("status_id") is None or (number(event["status_id"]) and isinstance(event["status_id"], int))
        assert all(v is None or isinstance(v, str) for v in (event.get("order_identifier"), status.get("status_name"), event.get("dt_current_timestamp")))
        return event.get("status_id"), event.get("order_identifier"), status.get("status_name"), None if time is None else float(time), event.get("dt_current_timestamp")
    except (ValueError, AssertionError, AttributeError):
        return None


def test_repairs_equal_a_plain_reading(spark, data_dir):
    made_up = [
        '﻿{"status_id": 1}', '﻿﻿{"status_id": 1}', '[{"status_id": 1}]', ' [ {"status_id": 2} ] ', '[[{"status_id": 1}]]', "[]", "[ ]",
        '[{"status_id": 1}, {"status_id": 2}]', '[{"status_id": 1}', '{"status": {"timestamp": "1.5E12"}}', '{"status": {"timestamp": " 15"}}',
        '{"status": {"timestamp": "late"}}', '{"status": {"timestamp": "015"}}', '﻿[{"status": {"timestamp": "-15"}}]', '{"status_id": "1"}', "", "[1]",
        '["a", {"b": "]"}]', '{"note": "[x]", "status_id": 3}', '{"timestamp": "12", "status": {"timestamp": "1e3"}}', '{"status_id": 1,}',
    ]
    lines = [r.value for r in status_lines.rejected_lines(read_feed(spark, str(data_dir / "sf0.01"), "status_lines")).collect()]
    rows = list(enumerate([*made_up, *lines]))
    found = {r.n: r for r in status_lines.repaired_lines(spark.createDataFrame(rows, "n long, value string")).collect()}
    for n, line in rows:
        event = repaired(line) if line is not None else None
        fields = ("status_id", "order_identifier", "status_status_name", "status_timestamp", "dt_current_timestamp")
        assert found[n].is_good == (event is not None), line
        assert tuple(found[n][f] for f in fields) == (event or (None,) * 5), line


def test_a_second_replay_adds_nothing(spark, data_dir, tmp_path):
    database = tables.create_database(spark, f"db_{uuid.uuid4().hex[:8]}", str(tmp_path / "warehouse"))
    lines = read_feed(spark, str(data_dir / "odd"), "status_lines")
    rejected = status_lines.rejected_lines(lines).select("source_file", "line_number", "value")
    places = [f"{database}.{name}" for name in ("quarantine", "bronze", "replayed")]
    tables.write_table(rejected, places[0])
    tables.write_table(tables.stored_status_names(feeds.bronze_status(status_lines.good_events(lines), "2025-06-01")), places[1])
    sizes = lambda: [tables.read_table(spark, place).count() for place in places if tables.table_exists(spark, place)]
    waiting, loaded = sizes()
    recovered = maintenance.replay_quarantine(spark, *places, "2025-06-02").collect()
    assert recovered and sizes() == [waiting - len(recovered), loaded + len(recovered), len(recovered)]
    # A run that stopped before it cleared the quarantine leaves all lines there.
    for left in (None, rejected):
        if left is not None:
            tables.write_table(left, places[0])
        assert maintenance.replay_quarantine(spark, *places, "2025-06-03").collect() == recovered
        assert sizes() == [waiting - len(recovered), loaded + len(recovered), len(recovered)]
