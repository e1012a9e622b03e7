"""Odd payloads and CSV texts, all made up for these tests."""

from __future__ import annotations

import datetime as dt

from plantpulse.operators import csvscan, decode
from plantpulse.sources.tables import ENV_POLLS_SCHEMA, MACHINE_POLLS_SCHEMA

NOW = dt.datetime(2024, 5, 6, 12)
GOOD = '{"current": 5, "timestamp": "2024-05-06T12:00:00"}'


def reasons(spark, *bodies):
    rows = [(i, None, "http://x/machine/m", NOW, 200, b) for i, b in enumerate(bodies)]
    polls = decode.classify_machine_polls(spark.createDataFrame(rows, MACHINE_POLLS_SCHEMA))
    return [r.reason for r in polls.orderBy("poll_id").collect()]


def test_body_is_one_object(spark):
    assert reasons(spark, GOOD, f" {GOOD} ", GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, f"[{GOOD}]", GOOD + "]", GOOD[:-1], "null", "") \
        == [None, None] + ["body"] * 8


def test_body_is_valid_json(spark):
    """Text that would only parse inside some wrapper, and single quotes, are no JSON."""
    assert reasons(spark, GOOD + ', "y": 1', GOOD.replace('"', "'"), GOOD + "],[" + GOOD, GOOD + ',{"_seal":"1"}',
                   GOOD + ',{"_seal":"1"}]', "{current: 5}", None) == ["body"] * 7


def test_current_is_a_decimal(spark):
    body = '{"current": %s, "timestamp": "2024-05-06T12:00:00"}'
    assert reasons(spark, *(body % x for x in ('"12.5"', "1e1", '"12.5f"', '"0x1p3"', "NaN", '"Infinity"', "null", "1e999"))) \
        == [None, None] + ["current"] * 6


def test_sensor_field_must_be_a_pair(spark):
    pair = '["2024-05-06T12:00:00", 1]'
    bodies = [f'{{"humidity": {h}, "pressure": {pair}, "temperature": {pair}}}' for h in (pair, "5", '"x"', '{"a": 1}', '["2024-05-06T12:00:00"]')]
    polls = spark.createDataFrame([(i, NOW, 200, b) for i, b in enumerate(bodies)], ENV_POLLS_SCHEMA)
    got = [r.reason for r in decode.classify_env_polls(polls).orderBy("poll_id").collect()]
    assert got == [None] + ["missing"] * 4


def test_reading_minutes_need_text(spark):
    bodies = ['{"timestamp": "n/a"}', '{"timestamp": 5, "x": {"timestamp": "2024"}}', "{}"]
    rows = [(i, None, "u", NOW, 200, b) for i, b in enumerate(bodies)]
    got = decode.reading_minutes(spark.createDataFrame(rows, MACHINE_POLLS_SCHEMA)).collect()
    assert [(r.poll_id, r.timestamp_text, r.minute) for r in got] == [(0, "n/a", None)]


def test_wide_and_empty_csv_fields(spark):
    header = ",".join([f"c{i}" for i in range(40)] + ["current", "name", "location"])
    line = "," * 40 + '7.5,,"a ""b"", c"'
    lines = spark.createDataFrame([(1, "x/machine_data.csv", 1, header), (2, "x/machine_data.csv", 2, line)],
                                  "line_id long, file string, line_no long, line string")
    row = csvscan.machine_rows(lines).first()
    assert (row["current"], row["name"], row["location"], row["state"]) == (7.5, "", 'a "b", c', None)
