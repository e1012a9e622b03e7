"""Sweeps, outages, charge, environment gaps and nightly models on small made-up histories."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from plantpulse.operators import environment, sweeps
from plantpulse.sources.tables import CATALOG_POLLS_SCHEMA


def t(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 5, 6, 23, 59) + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sweeps_keep_the_last_good_list_of_their_poller(spark):
    # Catalog responses made up for the test; sweep 3 fails hours after its poller's last list.
    polls = spark.createDataFrame([
        (1, t(0), 503, "busy"), (2, t(1), 200, '["r/machine/a", "r/machine/b", "x/machine/a"]'), (3, t(9000), 500, "busy"),
        (4, t(8999), 200, '["r/machine/c"]'), (5, t(9001), 200, "[]"), (6, t(9002), 503, "")], CATALOG_POLLS_SCHEMA)
    pollers = spark.createDataFrame([(i, 7) for i in (1, 2, 3, 5, 6)], "sweep_id long, poller_id long")
    lists = sweeps.poll_lists(polls, pollers)
    assert rows(lists) == [
        (2, "a", 7, "r/machine/a", 2, False), (2, "b", 7, "r/machine/b", 2, False),
        (3, "a", 7, "r/machine/a", 2, True), (3, "b", 7, "r/machine/b", 2, True), (4, "c", None, "r/machine/c", 4, False)]
    visits = spark.createDataFrame(
        [(2, "a", "status"), (2, "a", None), (3, "z", None), (3, "b", "body"), (None, "c", None), (4, "c", None), (9, None, "machine_id")],
        "sweep_id long, machine_id string, reason string")
    assert rows(sweeps.coverage(visits, lists, polls, pollers)) == [
        (1, 7, 0, 0, 0, 0, 0), (2, 7, 2, 1, 1, 1, 0), (3, 7, 2, 1, 0, 1, 1), (4, None, 0, 0, 0, 0, 0),
        (5, 7, 0, 0, 0, 0, 0), (6, 7, 0, 0, 0, 0, 0), (9, None, 0, 0, 0, 0, 0)]


def test_gaps_lie_on_the_line_between_readings(spark):
    gaps = spark.createDataFrame([(t(60 * i),) for i in (-1, 1, 2, 9)], "minute timestamp")
    env = spark.createDataFrame([(t(0), 1.0, 20.0, 5.0), (t(180), 4.0, 23.0, 5.0)],
                                "readtime timestamp, pressure double, temperature double, humidity double")
    assert rows(environment.fill_gaps(gaps, env)) == sorted([
        (t(-60), None, t(0), None, None, None), (t(60), t(0), t(180), 21.0, 2.0, 5.0),
        (t(120), t(0), t(180), 22.0, 3.0, 5.0), (t(540), t(180), None, None, None, None)], key=repr)
