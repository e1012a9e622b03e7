"""Catalog expansion and membership changes."""

from __future__ import annotations

import datetime as dt
import re
from plantpulse.plans import environment
from plantpulse.sources.tables import CATALOG_POLLS_SCHEMA, read_table


def t(minute: int) -> dt.datetime:
    return dt.datetime(2024, 5, 6, 23, 58) + dt.timedelta(minutes=minute)


# Catalog responses made up for the test; the third fetch fails, the last
# crosses midnight and lists a machine twice with a space after a comma.
ROWS = [
    (1, t(0), 200, '["$API_ROOT/machine/a","$API_ROOT/machine/b"]'),
    (2, t(1), 200, '["$API_ROOT/machine/b", "$API_ROOT/machine/c/"]'),
    (3, t(2), 503, "Service Unavailable"),
    (4, t(3), 200, '["$API_ROOT/machine/c", "$API_ROOT/machine/c", "$API_ROOT/machine/d"]'),
]


def polls(spark):
    return spark.createDataFrame(ROWS, CATALOG_POLLS_SCHEMA)


def broadcast_columns(df):
    """Columns that the physical plan gathers on the driver."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return " ".join(re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan))


def test_machine_lists_are_never_broadcast(spark, sf001):
    """Their files are small however many rows they hold."""
    assert not re.search("_now|_before|machine", broadcast_columns(environment.catalog_changes(spark, sf001)))


def test_poll_lists_are_never_broadcast(spark, sf001):
    assert not re.search("machine|url", broadcast_columns(environment.sweep_poll_lists(spark, sf001)))


def test_lists_are_parsed_in_many_tasks(spark, sf001):
    """Adaptive execution must not merge partitions whose lists compress to almost nothing."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert read_table(spark, sf001, "catalog_polls").rdd.getNumPartitions() == partitions > 1
