"""Minute alignment of machine readings with the environment, and the
correlation and training inputs built on it.

The join is an inner equi-join on the minute, not nearest-neighbour: a
reading in a minute without an env_data row is dropped. env_data has one row
per minute (525,600 rows a year): given as a stored table, its size is
known and Spark broadcasts it, so that the readings aren't shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.stats import pearson

MACHINE_TYPES = ("lathe", "mill", "saw", "laser")
FEATURES = ("temperature", "pressure", "humidity")
ALIGNED_COLUMNS = ["poll_id", "machine_id", "type", "reading_time", "current",
                   "readtime", "temperature", "pressure", "humidity"]


def minute_join(readings: DataFrame, env_data: DataFrame) -> DataFrame:
    """Readings joined to the env_data row of their UTC minute."""
    env = env_data.select("readtime", *FEATURES)
    keyed = readings.withColumn("readtime", F.date_trunc("minute", "reading_time"))
    return keyed.join(env, "readtime").select(*ALIGNED_COLUMNS)


def running(aligned: DataFrame) -> DataFrame:
    """Rows of machines drawing current (current > 0)."""
    return aligned.where(F.col("current") > 0)


def type_slices(running_rows: DataFrame, types: tuple[str, ...] = MACHINE_TYPES) -> DataFrame:
    """Training columns for the exact type names in ``types``."""
    return running_rows.where(F.col("type").isin(*types)).select(
        "poll_id", "current", *FEATURES, "type")


def correlations(rows: DataFrame, by: list[str], y: str = "current") -> DataFrame:
    """Row count and Pearson correlation of ``y`` with each feature per group."""
    return rows.groupBy(*by).agg(
        F.count("*").alias("n"),
        *[pearson(y, f).alias(f"corr_{f}") for f in FEATURES],
    )


def hourly_current_environment(typed_running: DataFrame, env_hourly: DataFrame) -> DataFrame:
    """Hourly mean current per type next to the hour's mean environment."""
    current = typed_running.groupBy("type", F.date_trunc("hour", "reading_time").alias("hour")).agg(
        F.count("*").alias("n_readings"), F.avg("current").alias("avg_current"))
    env = env_hourly.select("hour", *[f"avg_{f}" for f in FEATURES])
    return current.join(env, "hour").select(
        "type", "hour", "n_readings", "avg_current", "avg_temperature", "avg_pressure", "avg_humidity")
