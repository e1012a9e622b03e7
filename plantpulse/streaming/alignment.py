"""Live minute alignment of the two feeds, and model-based alerts on it.

Both feeds arrive in one stream and land in the job's logs. The minutes that a
micro-batch touches, by either feed, are joined again, so each reading ends with
its minute's final sensor values, whichever feed came first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators import model
from plantpulse.operators.align import MACHINE_TYPES, minute_join
from plantpulse.operators.keyed import env_data_from_accepted
from plantpulse.streaming.aggregates import (
    COMPACT_EVERY,
    environment_log,
    land_environment,
    land_readings,
    once_each,
    readings_log,
    tidy,
    whole,
)
from plantpulse.streaming.live import LiveTable, Store, start_batches
from plantpulse.streaming.relay import raw_feeds


def _start(spark: SparkSession, source: str, result: Callable[[DataFrame], DataFrame], table: LiveTable,
           checkpoint: str, available_now: bool, trigger: str, max_files_per_trigger: int | None) -> StreamingQuery:
    """Keep ``table`` equal to ``result`` over all aligned readings."""
    readings, environment = readings_log(table), environment_log(table)

    def handle(batch: DataFrame, writer: str, number: int) -> None:
        spans = whole([*land_readings(batch.where("feed = 'machine'"), readings, writer, number),
                       *land_environment(batch.where("feed = 'environment'"), environment, writer, number)], 60)
        if spans:
            env = env_data_from_accepted(once_each(environment, batch.sparkSession, spans))
            table.append(result(minute_join(once_each(readings, batch.sparkSession, spans), env)), writer, number)
            tidy(number, COMPACT_EVERY, batch.sparkSession, readings, environment, table)

    return start_batches(raw_feeds(spark, source, max_files_per_trigger), handle, table.name, checkpoint, available_now, trigger)


def alignment_table(out: str | Store) -> LiveTable:
    return Store.at(out).table(
        "minute_alignment", "poll_id long, machine_id string, type string, reading_time timestamp, current double, "
        "readtime timestamp, temperature double, pressure double, humidity double", "reading_time", ("poll_id",))


def start_minute_alignment(spark: SparkSession, source: str, out: str | Store, checkpoint: str, available_now: bool = False,
                           trigger: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously pair readings with their minute's sensor reading."""
    return _start(spark, source, lambda aligned: aligned, alignment_table(out), checkpoint, available_now, trigger,
                  max_files_per_trigger)


def read_alignment(spark: SparkSession, out: str | Store) -> DataFrame:
    return alignment_table(out).read(spark)


def alerts_table(out: str | Store) -> LiveTable:
    """Every scored reading, because a corrected sensor value can end an alert; ``alert`` is 1 for those that stand."""
    return Store.at(out).table(
        "preventive_alerts", "poll_id long, machine_id string, type string, reading_time timestamp, current double, "
        "predicted_current double, residual double, alert int", "reading_time", ("poll_id",))


def start_preventive_alerts(spark: SparkSession, source: str, models: DataFrame, out: str | Store,
                            checkpoint: str, k: float = 3.0, available_now: bool = False, trigger: str = "10 seconds",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score live aligned readings with saved models and record those that depart by over ``k`` times the model's error.

    ``models`` is the loaded model table, one row per machine type.
    """
    def alerts(aligned: DataFrame) -> DataFrame:
        rows = aligned.where((F.col("current") > 0) & F.col("type").isin(*MACHINE_TYPES))
        scored = model.predict(model.with_features(rows), models.select("type", "weights", "rmse"))
        residual = F.col("current") - F.col("prediction")
        return scored.select(
            "poll_id", "machine_id", "type", "reading_time", "current", F.col("prediction").alias("predicted_current"),
            residual.alias("residual"), (F.abs(residual) > F.lit(k) * F.col("rmse")).cast("int").alias("alert"))

    return _start(spark, source, alerts, alerts_table(out), checkpoint, available_now, trigger, max_files_per_trigger)


def read_alerts(spark: SparkSession, out: str | Store) -> DataFrame:
    return alerts_table(out).read(spark).where("alert = 1").drop("alert")
