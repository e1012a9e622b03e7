"""Approximate reports stay within their promised error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plantpulse.plans import analysis, machines


def _rank_ok(values: list[float], reported: float, q: float) -> bool:
    """``reported`` is an actual value whose rank is within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_latency_percentiles_within_rank_tolerance(spark, sf01):
    rows = machines.readings(spark, sf01, ["machine_id", "reading_time", "fetched_at"]).select(
        "machine_id", ((F.unix_micros("fetched_at") - F.unix_micros("reading_time")) / 1e6).alias("d")
    ).toPandas()
    for r in analysis.poll_latency_percentiles(spark, sf01).collect():
        values = rows.loc[rows.machine_id == r.machine_id, "d"].tolist()
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, got, q), (r.machine_id, q)


def test_current_percentiles_within_rank_tolerance(spark, sf01):
    rows = machines.readings(spark, sf01, ["type", "current"]).where(
        (F.col("current") > 0) & F.col("type").isin("lathe", "mill", "saw", "laser")).toPandas()
    for r in analysis.current_percentiles_by_type(spark, sf01).collect():
        values = rows.loc[rows.type == r.type, "current"].tolist()
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, q), (r.type, q)


def test_distinct_counts_within_five_percent(spark, sf01):
    readings = machines.readings(spark, sf01, ["machine_id", "reading_time"]).withColumn(
        "day", F.to_date("reading_time"))
    exact = {r.day: r for r in readings.groupBy("day").agg(
        F.count("*").alias("polls"),
        F.count_distinct("machine_id", "reading_time").alias("readings"),
        F.count_distinct("machine_id").alias("machines")).collect()}
    for r in analysis.distinct_readings_per_day(spark, sf01).collect():
        want = exact[r.day]
        assert r.n_polls == want.polls
        assert abs(r.approx_readings - want.readings) <= 0.05 * want.readings
        assert abs(r.approx_machines - want.machines) <= 0.05 * want.machines
