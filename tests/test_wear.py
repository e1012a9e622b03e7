"""Effects of the environment and drifting machines, against numpy; exported lines against tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.operators import verify, wear
from plantpulse.plans import analysis

SCHEMA = "machine_id string, type string, readtime timestamp, temperature double, pressure double, humidity double, current double"


def made_up(lift=0.0):
    """Two types over five days; currents follow the environment, machines differ, and m0 is raised on the last day."""
    draw, rows = np.random.default_rng(1), []
    for machine in range(6):
        for day in range(5):
            if machine == 3 and day == 2:
                continue
            for minute in range(draw.integers(1, 30)):
                t, p, h = 20 + draw.normal(), 1000 + 3 * draw.normal(), 50 + 5 * draw.normal()
                current = 10 * machine + 0.5 * t - 0.1 * p + 0.2 * h + 100 + draw.normal() * 0.1 + (lift if machine == 0 and day == 4 else 0)
                rows.append((f"m{machine}", ("mill", "saw")[machine % 2], dt.datetime(2024, 5, 6 + day, 10, minute), t, p, h, current))
    return rows


def fitted(rows):
    """Least squares on differences to each machine's means."""
    x = np.array([r[3:] for r in rows], float)
    for machine in {r[0] for r in rows}:
        own = [r[0] == machine for r in rows]
        x[own] -= x[own].mean(axis=0)
    weights, _, rank, _ = np.linalg.lstsq(x[:, :3], x[:, 3], rcond=1e-9)
    return weights if rank == 3 else None, 1 - ((x[:, 3] - x[:, :3] @ weights) ** 2).sum() / (x[:, 3] ** 2).sum()


def test_effects(spark):
    rows = made_up()
    few = [("x", "laser", dt.datetime(2024, 5, 6, 10, i % 3), 20.0 + i % 3, 1000.0 + i % 2, 50.0, 5.0 + i) for i in range(9)]
    found = {r.type: r for r in wear.environment_effects(spark.createDataFrame([*rows, *few], SCHEMA)).collect()}
    for kind in ("mill", "saw"):
        own = [r for r in rows if r[1] == kind]
        weights, explained = fitted(own)
        assert list(found[kind][3:6]) == pytest.approx(weights, rel=1e-8) and found[kind].explained == pytest.approx(explained, rel=1e-9)
        assert (found[kind].n, found[kind].n_machines) == (len(own), 3)
    assert found["laser"].effect_humidity is None and found["laser"].explained is None and found["laser"].n == 9


def test_drift(spark):
    rows = made_up()
    found = {(r.machine_id, r.day.day): r for r in wear.machine_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    for (machine, day), got in found.items():
        today = np.array([r[3:] for r in rows if r[0] == machine and r[2].day == day])
        past = np.array([r[3:] for r in rows if r[0] == machine and r[2].day < day])
        assert (got.n_day, got.n_earlier) == (len(today), len(past)) and got.mean_current == pytest.approx(today[:, 3].mean())
        weights = fitted([r for r in rows if r[1] == got.type and r[2].day < day])[0] if len(past) else None
        if weights is None:
            assert got.drift is None
        else:
            expected = past[:, 3].mean() + weights @ (today[:, :3].mean(axis=0) - past[:, :3].mean(axis=0))
            assert got.expected_current == pytest.approx(expected, rel=1e-8)
    assert len(found) == 29
    lifted = {(r.machine_id, r.day.day): r for r in wear.machine_drift(spark.createDataFrame(made_up(2.0), SCHEMA)).collect()}
    for key, got in lifted.items():
        if got.drift is not None:
            assert got.drift - found[key].drift == pytest.approx(2.0 if key == ("m0", 10) else 0.0, abs=1e-8)


def test_effects_of_the_feeds(spark, sf01):
    rows = [tuple(r) for r in analysis.typed_running(spark, sf01).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    for got in analysis.environment_effects(spark, sf01).collect():
        weights, explained = fitted([r for r in rows if r[1] == got.type])
        assert list(got[3:6]) == pytest.approx(weights, rel=1e-5) and got.explained == pytest.approx(explained, rel=1e-5)


def test_exports_are_compared_line_by_line(spark):
    stored = spark.createDataFrame([("a", 1.0, "x"), ("b", None, None), ("c", 2.0, "y")], "k string, v double, t string")
    lines = [("f", "a", 1.0, "x"), ("f", "a", 1.0, "X"), ("f", "b", None, ""), ("f", "d", 1.0, "x"), ("f", "", 1.0, "x"), ("f", None, 1.0, "x"),
             ("g", "c", None, "y"), ("g", "c", 2.0, "y"), ("g", "c", 2.0, "y")]
    found = verify.compare(spark.createDataFrame(lines, "file string, k string, v double, t string"), stored, ["k"])
    assert {tuple(r) for r in found.collect()} == {("f", 6, 2, 1, 2, 1), ("g", 3, 0, 0, 2, 1)}
