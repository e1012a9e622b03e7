"""Physical plans: no Python UDFs, no unbounded pair joins, few exchanges."""

from __future__ import annotations

import pytest

from plantpulse.plans import analysis, machines


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_shuffles_polls_once_and_prunes_the_scan(spark, sf001):
    """Readings are decoded once, after one shuffle of polls; the average never sees a body."""
    def executed(df):
        df.collect()
        plan = physical_plan(df).split("== Initial Plan ==")[0]
        return plan, [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]

    plan, shuffles = executed(machines.readings(spark, sf001, ["machine_id", "reading_time", "current", "current_alert", "type"]))
    assert len(shuffles) == 1 and "poll_id" in shuffles[0]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "sweep_id" not in read_schema and "body" in read_schema
    plan, shuffles = executed(machines.alarms_with_average(spark, sf001))
    assert len(shuffles) <= 2 and "body" not in plan  # sums per machine and tick, buckets of ticks


def test_env_side_is_broadcast_not_the_readings(spark, sf001):
    plan = physical_plan(analysis.minute_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
