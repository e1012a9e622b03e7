"""Environment-table summaries: hourly statistics, revisions, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.sequence import nearest_value

MEASURES = ["temperature", "pressure", "humidity"]


def hourly_summary(env_data: DataFrame) -> DataFrame:
    """Minimum, mean and maximum of each measure per UTC hour of readtime."""
    aggs = [F.count("*").alias("n_minutes")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.avg(m).alias(f"avg_{m}"), F.max(m).alias(f"max_{m}")]
    return env_data.groupBy(F.date_trunc("hour", "readtime").alias("hour")).agg(*aggs)


def revisions(accepted: DataFrame) -> DataFrame:
    """Reading minutes whose polls carry more than one (h, p, t) version.

    Two-level aggregation: polls are first combined per (readtime, values),
    then per readtime, so the distinct-version count never needs a set of
    rows in memory. First and final values come from the earliest and latest
    fetched poll (ties by poll id).
    """
    order = F.struct("fetched_at", "poll_id")
    versions = accepted.groupBy("readtime", "humidity", "pressure", "temperature").agg(
        F.count("*").alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    values = F.struct("pressure", "temperature")
    per_minute = versions.groupBy("readtime").agg(
        F.sum("_n").alias("n_polls"),
        F.count("*").alias("n_versions"),
        F.min_by(values, "_first").alias("_f"),
        F.max_by(values, "_last").alias("_l"),
    )
    return per_minute.where(F.col("n_versions") > 1).select(
        "readtime", "n_polls", "n_versions",
        F.col("_f.pressure").alias("first_pressure"), F.col("_l.pressure").alias("final_pressure"),
        F.col("_f.temperature").alias("first_temperature"),
        F.col("_l.temperature").alias("final_temperature"),
    )


def minute_gaps(readings: DataFrame, env_data: DataFrame) -> DataFrame:
    """Minutes with machine readings but no env_data row.

    Distinct machines per minute use a two-level aggregation.
    """
    per_machine = readings.groupBy(
        F.date_trunc("minute", "reading_time").alias("minute"), "machine_id"
    ).agg(F.count("*").alias("_n"))
    per_minute = per_machine.groupBy("minute").agg(
        F.sum("_n").alias("n_readings"), F.count("machine_id").alias("n_machines"))
    minutes = env_data.select(F.col("readtime").alias("minute"))
    return per_minute.join(minutes, "minute", "left_anti")


def latest_per_hour(accepted: DataFrame) -> DataFrame:
    """Per UTC hour, the accepted poll with the greatest readtime (ties: last
    fetched, then highest poll id)."""
    values = F.struct("readtime", "pressure", "temperature", "humidity")
    order = F.struct("readtime", "fetched_at", "poll_id")
    return accepted.groupBy(F.date_trunc("hour", "readtime").alias("hour")).agg(
        F.max_by(values, order).alias("_w")
    ).select("hour", "_w.readtime", "_w.pressure", "_w.temperature", "_w.humidity")


def fill_gaps(gaps: DataFrame, env_data: DataFrame) -> DataFrame:
    """Environment of the minutes in ``gaps``, on the straight line between the nearest readings.

    Nothing is extrapolated: before the first and after the last reading the
    measures are null. Estimated minutes never serve as neighbours.
    """
    reading = F.struct("readtime", *MEASURES)
    rows = gaps.select("minute", F.lit(None).cast("timestamp").alias("readtime"),
                       *[F.lit(None).cast("double").alias(m) for m in MEASURES]).unionByName(
        env_data.select(F.col("readtime").alias("minute"), "readtime", *MEASURES))
    for name, later in (("_before", False), ("_after", True)):
        rows = nearest_value(rows, name, F.when(F.col("readtime").isNotNull(), reading), [], ["minute"],
                             F.date_trunc("day", "minute"), later)
    start = F.unix_micros("_before.readtime")
    share = (F.unix_micros("minute") - start) / (F.unix_micros("_after.readtime") - start)

    def between(measure):
        low, high = F.col(f"_before.{measure}"), F.col(f"_after.{measure}")
        return (low + (high - low) * share).alias(measure)

    return rows.where(F.col("readtime").isNull()).select(
        "minute", F.col("_before.readtime").alias("before_readtime"), F.col("_after.readtime").alias("after_readtime"),
        *[between(m) for m in MEASURES])
