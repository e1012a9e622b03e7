"""Decoding raw poll responses: accepted readings and reject reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plantpulse.operators import decode
from plantpulse.sources.tables import ENV_POLLS_SCHEMA, MACHINE_POLLS_SCHEMA, read_table

ROOT = "https://api.example/api/v1/machine/"
T0 = dt.datetime(2024, 5, 6, 10, 0, 5)

# Poll responses made up for the test, one per decoding rule.
MACHINE_ROWS = [
    (1, 7, ROOT + "m1", T0, 200,
     '{"current":12.5,"current_alert":10,"location":"Hall Ést, Bay 1","name":"Mill","state":"working",'
     '"timestamp":"2024-05-06T10:00:04.5","type":" Mill "}'),
    (1, 7, ROOT + "m1", T0, 200,
     '{"current":12.5,"current_alert":10,"location":"Hall Ést, Bay 1","name":"Mill","state":"working",'
     '"timestamp":"2024-05-06T10:00:04.5","type":" Mill "}'),
    (2, 7, ROOT + "m2/", T0, 200, '{"current":"7.25","timestamp":"2024-05-06T12:00:04+02:00","firmware":"x"}'),
    (3, 7, ROOT + "m3", T0, None, None),
    (4, 7, ROOT + "m3", T0, 503, "<html>503</html>"),
    (5, 7, ROOT + "m3", T0, 200, '{"current":1.0,"timest'),
    (6, 7, ROOT + "m3", T0, 200, "{}"),
    (7, 7, ROOT + "m3", T0, 200, '{"current":NaN,"timestamp":"2024-05-06T10:00:04"}'),
    (8, 7, ROOT + "m3", T0, 200, '{"current":"abc","timestamp":"2024-05-06T10:00:04"}'),
    (9, 7, ROOT + "m3", T0, 200, '{"current":null,"timestamp":"2024-05-06T10:00:04"}'),
    (10, 7, ROOT + "m3", T0, 200, '{"current":1.0,"timestamp":"n/a"}'),
    (11, 7, ROOT + "m3", T0, 200, '{"current":1.0,"timestamp":"0000-00-00T00:00:00"}'),
    (12, 7, "https://api.example/", T0, 200, '{"current":1.0,"timestamp":"2024-05-06T10:00:04"}'),
    (13, 7, ROOT + "m3", T0, 200, '[1, 2]'),
]

EXPECTED_REASONS = {3: "status", 4: "status", 5: "body", 6: "current", 7: "current", 8: "current",
                    9: "current", 10: "timestamp", 11: "timestamp", 12: "machine_id", 13: "body"}


def machine_polls(spark):
    return spark.createDataFrame(MACHINE_ROWS, MACHINE_POLLS_SCHEMA)


def test_accepted_readings_typed_and_tagged(spark):
    rows = {r.poll_id: r for r in decode.accepted_readings(machine_polls(spark)).collect()}
    assert sorted(rows) == [1, 2]
    first = rows[1]
    assert first.machine_id == "m1"
    assert first.reading_time == dt.datetime(2024, 5, 6, 10, 0, 4, 500000)
    assert (first.current, first.current_alert) == (12.5, 10.0)
    assert (first.location, first.type) == ("Hall Ést, Bay 1", " Mill ")
    second = rows[2]
    assert second.machine_id == "m2"
    assert second.current == 7.25 and second.current_alert is None and second.location is None
    assert second.reading_time == dt.datetime(2024, 5, 6, 10, 0, 4)


def test_reject_reasons_first_failure(spark):
    got = {r.poll_id: r.reason for r in decode.machine_rejects(machine_polls(spark)).collect()}
    assert got == EXPECTED_REASONS


def test_accepted_and_rejected_partition_poll_ids(spark, sf001, odd):
    for folder in (sf001, odd):
        polls = read_table(spark, folder, "machine_polls")
        accepted = decode.accepted_readings(polls).select("poll_id")
        rejected = decode.machine_rejects(polls).select("poll_id")
        assert accepted.join(rejected, "poll_id").count() == 0
        assert accepted.count() + rejected.count() == polls.select("poll_id").distinct().count()


def test_reading_minutes_keeps_unparseable_text(spark):
    got = {r.poll_id: (r.timestamp_text, r.minute) for r in decode.reading_minutes(machine_polls(spark)).collect()}
    assert got[1] == ("2024-05-06T10:00:04.5", dt.datetime(2024, 5, 6, 10, 0))
    assert got[10] == ("n/a", None)
    assert 6 not in got and 3 not in got


# Sensor responses made up for the test.
ENV_ROWS = [
    (1, T0, 200, '{"humidity":["2024-05-06T09:59:00",90.5],"pressure":["2024-05-06T10:00:00",1001],'
                 '"temperature":["2024-05-06T10:00:00",20.25]}'),
    (2, T0, 200, '{"temperature":["2024-05-06 10:01:00Z","19.5"],"pressure":["2024-05-06 10:01:00",999.5],'
                 '"humidity":["2024-05-06 10:01:00Z",88]}'),
    (3, T0, 503, "Service Unavailable"),
    (4, T0, 200, '{"humidity":["2024-05-06T10:0'),
    (5, T0, 200, '{"humidity":["2024-05-06T10:00:00",90],"temperature":["2024-05-06T10:00:00",20]}'),
    (6, T0, 200, '{"humidity":["2024-05-06T10:00:00"],"pressure":["2024-05-06T10:00:00",1],'
                 '"temperature":["2024-05-06T10:00:00",20]}'),
    (7, T0, 200, '{"humidity":["2024-05-06T10:00:00",null],"pressure":["2024-05-06T10:00:00",1],'
                 '"temperature":["2024-05-06T10:00:00",20]}'),
    (8, T0, 200, '{"humidity":["2024-05-06T10:00:00",1],"pressure":["2024-05-06T10:00:00",1],'
                 '"temperature":["2024-05-06T10:00:00","NaN"]}'),
    (9, T0, 200, '{"humidity":["later",1],"pressure":["2024-05-06T10:00:00",1],'
                 '"temperature":["2024-05-06T10:00:00",2]}'),
]


def test_environment_decode_and_rejects(spark):
    polls = spark.createDataFrame(ENV_ROWS, ENV_POLLS_SCHEMA)
    ok = {r.poll_id: r for r in decode.accepted_env(polls).collect()}
    assert sorted(ok) == [1, 2]
    assert ok[1].readtime == dt.datetime(2024, 5, 6, 9, 59)
    assert (ok[1].humidity, ok[1].pressure, ok[1].temperature) == (90.5, 1001.0, 20.25)
    assert ok[2].readtime == dt.datetime(2024, 5, 6, 10, 1) and ok[2].temperature == 19.5
    reasons = {r.poll_id: r.reason for r in decode.env_rejects(polls).collect()}
    assert reasons == {3: "status", 4: "body", 5: "missing", 6: "missing", 7: "value", 8: "value", 9: "time"}


def test_decode_uses_no_python_udf(spark, sf001):
    plan = decode.accepted_readings(read_table(spark, sf001, "machine_polls"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_prunes_columns(spark, sf001):
    df = decode.accepted_readings(read_table(spark, sf001, "machine_polls"), ["machine_id", "current"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "sweep_id" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert F is not None
