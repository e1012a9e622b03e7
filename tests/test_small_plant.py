"""Batch jobs on a plant of two machines and one sensor, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from plantpulse.plans import analysis, environment, machines
from plantpulse.sources.tables import CATALOG_POLLS_SCHEMA, ENV_POLLS_SCHEMA, MACHINE_POLLS_SCHEMA


def t(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-05-06T{clock}")


def poll(number, machine, fetched, current=None, alert=5, state="working", read=None, status=200, kind=None):
    """A machine poll made up for the test; without a current, it failed."""
    kind = kind or {"a": "lathe", "b": "mill"}[machine]
    body = json.dumps({"current": current, "current_alert": alert, "location": "hall 1", "name": machine.upper(), "state": state,
                       "timestamp": f"2024-05-06T{read or fetched}", "type": kind}) if current is not None else None
    return number, 1, f"https://x/machine/{machine}", t(fetched), status, body


MACHINE_POLLS = [
    poll(1, "a", "10:00:10", 4), poll(2, "a", "10:00:40", 8), poll(2, "a", "10:00:40", 8),  # delivered twice
    poll(3, "a", "10:01:20", 0, state="idle"),
    poll(4, "b", "10:00:30", 5), poll(5, "b", "11:00:00", 9, alert=6), poll(6, "b", "11:00:20", status=503), poll(7, "b", "11:00:40", status=None),
    poll(8, "a", "12:00:40", 8, read="10:00:40"),  # the machine repeats its reading two hours later
    poll(9, "b", "10:01:50", 2, kind="Mill "),
]


def sensed(number, fetched, minute, humidity, pressure, temperature):
    return number, t(fetched), 200, json.dumps({k: [f"2024-05-06T{minute}:00", v] for k, v in (
        ("humidity", humidity), ("pressure", pressure), ("temperature", temperature))})


ENV_POLLS = [sensed(1, "10:00:05", "10:00", 50, 1000, 20), sensed(2, "10:00:50", "10:00", 50, 1000, 22),  # corrected
             sensed(3, "10:01:05", "10:01", 60, 1002, 10), (4, t("10:02:00"), 503, "down")]


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plant"))
    for name, rows, schema in (("machine_polls", MACHINE_POLLS, MACHINE_POLLS_SCHEMA), ("env_polls", ENV_POLLS, ENV_POLLS_SCHEMA),
                               ("catalog_polls", [], CATALOG_POLLS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


DAY = dt.date(2024, 5, 6)
HOUR, NEXT, NOON = t("10:00:00"), t("11:00:00"), t("12:00:00")
FIRST, SECOND = (HOUR, 22, 1000, 50), (t("10:01:00"), 10, 1002, 60)  # the sensor's minutes, with their last values
ALIGNED = [(1, "a", "lathe", t("10:00:10"), 4, *FIRST), (2, "a", "lathe", t("10:00:40"), 8, *FIRST), (4, "b", "mill", t("10:00:30"), 5, *FIRST),
           (8, "a", "lathe", t("10:00:40"), 8, *FIRST), (9, "b", "Mill ", t("10:01:50"), 2, *SECOND)]

RESULTS = {
    # A current equal to the threshold is no alarm; the reading that the machine repeated counts as a poll of its own.
    machines.alarm_filter: [(2, "a", t("10:00:40"), 8, 5, 3), (5, "b", NEXT, 9, 6, 3), (8, "a", t("10:00:40"), 8, 5, 3)],
    machines.machine_average: [("a", 4, 5, 8), ("b", 3, 16 / 3, 9)],
    machines.alarm_counts_by_machine_hour: [("a", HOUR, 4, 2, 5), ("b", HOUR, 2, 0, 3.5), ("b", NEXT, 1, 1, 9)],
    machines.alarm_rate_by_type_location: [("lathe", "hall 1", 3, 2, 2 / 3), ("mill", "hall 1", 3, 1, 1 / 3)],
    # Here it doesn't: a machine has one reading at a time.
    machines.machine_utilisation_daily: [("a", DAY, 3, 2, 1, 0, 2 / 3), ("b", DAY, 3, 3, 0, 0, 1)],
    machines.latest_machine_reading: [("a", t("10:01:20"), t("10:01:20"), 0, 5, "idle", "lathe", 4), ("b", NEXT, NEXT, 9, 6, "working", "mill", 3)],
    environment.environment_hourly_summary: [(HOUR, 2, 10, 16, 22, 1000, 1001, 1002, 50, 55, 60)],
    environment.environment_revisions: [(HOUR, 2, 2, 1000, 1000, 20, 22)],
    environment.environment_minute_gaps: [(NEXT, 1, 1)],
    analysis.minute_join: [*ALIGNED, (3, "a", "lathe", t("10:01:20"), 0, *SECOND)],
    analysis.running_filter: ALIGNED,
    analysis.type_slices: [(1, 4, *FIRST[1:], "lathe"), (2, 8, *FIRST[1:], "lathe"), (4, 5, *FIRST[1:], "mill"), (8, 8, *FIRST[1:], "lathe")],
    # Within a type the sensor's values don't vary; machine b has two points.
    analysis.correlations_by_type: [("lathe", 3, None, None, None), ("mill", 1, None, None, None)],
    analysis.correlations_by_day: [("lathe", DAY, 3, None, None, None), ("mill", DAY, 1, None, None, None)],
    analysis.correlations_by_machine: [("a", 3, None, None, None), ("b", 2, 1, -1, -1)],
    analysis.hourly_current_environment: [("lathe", HOUR, 3, 20 / 3, 16, 1001, 55), ("mill", HOUR, 1, 5, 16, 1001, 55)],
    analysis.late_arrivals_report: [("environment", DAY, 3, 0, 50, 0), ("machine", DAY, 7, 1, 7200, 0)],
    analysis.duplicate_poll_report: [("a", 5, 4, 1, 4, 3, 1), ("b", 5, 5, 0, 3, 3, 0)],
    analysis.poll_failure_rates: [("a", HOUR, 3, 0, 0, 0, 0), ("a", NOON, 1, 0, 0, 0, 0), ("b", HOUR, 2, 0, 0, 0, 0), ("b", NEXT, 3, 1, 1, 0, 2 / 3)],
    analysis.machine_attribute_variants: [
        ("a", "location", "hall 1", 4, t("10:00:10"), t("10:01:20")), ("a", "name", "A", 4, t("10:00:10"), t("10:01:20")),
        ("a", "state", "idle", 1, t("10:01:20"), t("10:01:20")), ("a", "state", "working", 3, t("10:00:10"), t("10:00:40")),
        ("a", "type", "lathe", 4, t("10:00:10"), t("10:01:20")), ("b", "location", "hall 1", 3, t("10:00:30"), NEXT),
        ("b", "name", "B", 3, t("10:00:30"), NEXT), ("b", "state", "working", 3, t("10:00:30"), NEXT),
        ("b", "type", "Mill ", 1, t("10:01:50"), t("10:01:50")), ("b", "type", "mill", 2, t("10:00:30"), NEXT)],
}


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_result(spark, plant, job):
    got, expected = [tuple(r) for r in job(spark, plant).collect()], RESULTS[job]
    assert len(got) == len(expected)
    by_key = lambda rows: sorted(rows, key=lambda r: [str(x) for x in r[:3]])
    for row, wanted in zip(by_key(got), by_key(expected), strict=True):
        assert [x if not isinstance(x, float) else pytest.approx(x, rel=1e-9) for x in row] == list(wanted)
