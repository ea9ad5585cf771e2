"""Raw status line parsing against a plain-Python reading of the same rule."""

import json

from pyspark.sql import functions as F

from dispatchlake.sources.status_lines import PLAIN_EVENT, parse_lines, split_lines

# Made-up raw lines for the test, one per kind of breakage.
ODD_LINES = [
    '{"status_id":3,"order_identifier":"o-1","status":{"status_name":"Accepted","timestamp":1.7449945E12},"dt_current_timestamp":"x"}',
    '{"status_id":3,"order_identifier":"o-1","status":{"status_name":"Accepted","timestamp":"1744994500000"}}',
    '{"status_id":"stage-3","order_identifier":"o-1"}',
    '{"status_id":3.5,"order_identifier":"o-1"}',
    '{"status_id":3,"order_identifier":7}',
    '{"status_id":3,"status":"Accepted"}',
    '{"status_id":3,"order_identifier":"o-1",}',
    '[{"status_id":3}]',
    '﻿{"status_id":3}',
    "",
    "<<heartbeat>>",
    '{"status_id":3,"order_identi',
    '{"status_id":3,"order_identifier":"o-1","eta_minutes":4,"courier_position":{"lat":1.5,"lon":2}}',
    '{"order_identifier":"o-2"}',
    '{"status_id":null,"status":null}',
]


def python_rule(v):
    try:
        o = json.loads(v)
    except ValueError:
        return False
    if not isinstance(o, dict):
        return False
    for k, t in [("status_id", int), ("order_identifier", str), ("dt_current_timestamp", str)]:
        if o.get(k) is not None and (not isinstance(o[k], t) or isinstance(o[k], bool)):
            return False
    s = o.get("status")
    if s is not None:
        if not isinstance(s, dict):
            return False
        if s.get("status_name") is not None and not isinstance(s["status_name"], str):
            return False
        ts = s.get("timestamp")
        if ts is not None and (not isinstance(ts, (int, float)) or isinstance(ts, bool)):
            return False
    return True


def test_made_up_lines(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_LINES)], "n int, value string")
    got = {r.n: r.is_good for r in parse_lines(df).collect()}
    assert got == {i: python_rule(v) for i, v in enumerate(ODD_LINES)}


def test_extracted_values(spark):
    df = spark.createDataFrame([(ODD_LINES[0],), (ODD_LINES[12],)], "value string")
    rows = parse_lines(df).collect()
    assert rows[0].status_timestamp == 1.7449945e12 and rows[0].status_id == 3
    assert rows[1].eta_minutes == 4 and rows[1].courier_position_lon == 2.0 and rows[1].has_new_fields


def test_feed_lines_partition(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "odd" / "status_lines.parquet"))
    parsed = parse_lines(lines).select("value", "is_good").collect()
    assert all(r.is_good == python_rule(r.value) for r in parsed)
    good = sum(r.is_good for r in parsed)
    assert 0 < good < len(parsed) == lines.count()


def test_text_after_the_object_is_rejected(spark):
    # Made-up lines: one value and nothing else makes a line good.
    lines = ['{"status_id":3}', ' {"status_id":3} ', '{"status_id":3} xyz', '{"status_id":3}{"status_id":4}', '{"status_id":3},{"status_id":4}', '{"status_id":3}],[1', '[{"status_id":3}]', "3", ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, value string")
    assert {r.n for r in parse_lines(df).where("is_good").collect()} == {0, 1}


def test_a_line_is_parsed_once_for_all_its_columns(spark):
    df = spark.createDataFrame([("{}",)], "value string")
    plan = parse_lines(df).where("is_good AND status_id > 1 AND eta_minutes > 1")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("parseJson") <= 2


def test_stored_lines_are_events_or_text(spark):
    # Made-up lines: an event, and the same event followed by what would close an object around it.
    event = ODD_LINES[0]
    lines = [event, event + ',"whole":true} x', event + ',"\\u0077hole":false}}', event + "}", event + " x"]
    df = spark.createDataFrame([("f", line) for line in lines], "source_file string, value string")
    rows = split_lines(df).collect()
    assert [r.is_good for r in rows] == [python_rule(line) for line in lines] == [True] + [False] * 4
    assert [r.value for r in rows] == [None, *lines[1:]] and rows[0].status_status_name == "Accepted"


def test_plain_events_are_read_without_the_general_parser(spark):
    # Made-up lines: declared fields in any order are plain; a repeated or unknown field, an escape, other letters or a rest is not.
    plain = [
        ODD_LINES[0],
        '{"status": {"timestamp": 1744994500000, "status_name": "On Hold"}, "status_id": 3}',
        '{"status_id":null,"status":null}',
        '{"dt_current_timestamp":"","status":{}}',
        '{"status":{"timestamp":1744994500000.125}}',
        "{}",
    ]
    other = [
        '{"status_id":3,"status_id":4}',
        '{"status":{"timestamp":1,"timestamp":2}}',
        '{"status_id":3,"eta_minutes":4}',
        '{"order_identifier":"a\\u0062"}',
        '{"order_identifier":"Übergabe"}',
        '{"status":{"timestamp":-1}}',
        '{"status_id":12345678901234567890}',
        '{"status_id":03}',
        '{"status_id":3,}',
        '{"status_id":3 "status":null}',
        '{"status_id":3}\n',
        '{"status_id":3}}',
    ]
    df = spark.createDataFrame([(line,) for line in plain + other], "value string")
    assert [r[0] for r in df.select(F.col("value").rlike(PLAIN_EVENT)).collect()] == [True] * len(plain) + [False] * len(other)
    # A blank before a line keeps its meaning and takes it to the general parser.
    general = parse_lines(df.select(F.concat(F.lit(" "), "value").alias("value"))).drop("value").collect()
    assert parse_lines(df).drop("value").collect() == general
    assert [r.is_good for r in general[: len(plain)]] == [True] * len(plain)
