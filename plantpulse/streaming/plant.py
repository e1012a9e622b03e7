"""The production setup: one log of raw responses, and the jobs that fill one store from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.streaming import alarms, collect, relay
from plantpulse.streaming.live import Store


def start_jobs(spark: SparkSession, log: str, store: Store, checkpoints: str, available_now: bool = False,
               files_per_batch: tuple[int | None, int | None, int | None] = (None, None, None)) -> list[StreamingQuery]:
    """Start both collectors and the alarm job side by side on a relay's log.

    Each keeps its place in the log in a checkpoint of its own and can stop,
    restart or run ahead without the others. ``files_per_batch`` limits the batches of
    the machine collector, the sensor collector and the alarm job.
    """
    polls = [relay.read_relay_stream(spark, log, feed, most)
             for feed, most in zip(("machine", "environment", "machine"), files_per_batch, strict=True)]
    return [
        collect.start_machine_collection(spark, polls[0], store, f"{checkpoints}/machines", available_now=available_now),
        collect.start_env_collection(spark, polls[1], store, f"{checkpoints}/environment", available_now=available_now),
        alarms.start_alarm_job(spark, polls[2], store, f"{checkpoints}/alarms", available_now=available_now),
    ]


def take_stock(spark: SparkSession, store: Store) -> DataFrame:
    """Rows, machines and mean value of every table in the store, by UTC hour."""
    def by_hour(name: str, rows: DataFrame, time: str, value: str) -> DataFrame:
        machines = F.count_distinct("machine_id") if "machine_id" in rows.columns else F.lit(None).cast("long")
        return rows.groupBy(F.date_trunc("hour", time).alias("hour")).agg(
            F.count(F.lit(1)).alias("n_rows"), machines.alias("n_machines"), F.avg(value).alias("mean_value")) \
            .select(F.lit(name).alias("table_name"), "hour", "n_rows", "n_machines", "mean_value")

    return by_hour("machine_data", collect.read_machine_data(spark, store), "reading_time", "current").unionByName(
        by_hour("env_data", collect.read_env_data(spark, store), "readtime", "temperature")).unionByName(
        by_hour("moving_average", alarms.read_moving_average(spark, store), "reading_time", "avg_current"))
