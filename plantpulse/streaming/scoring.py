"""Score environment readings as they arrive, with models that are replaced while the stream runs.

Each day's models are a folder of their own, which appears in one step. Every
micro-batch looks up the newest ones again, so retraining needs no restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators import decode, model
from plantpulse.sources.tables import stream_table
from plantpulse.streaming.live import LiveTable, Store, names_in, publish_folder, start_batches

MODELS = T.StructType([T.StructField("type", T.StringType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])


def save_models(models: DataFrame, path: str, day: dt.date) -> None:
    """Publish the models (type, weights) that hold from a day on; a day's models are saved once."""
    publish_folder(models.select(*MODELS.names).coalesce(1), path, f"day={day.isoformat()}")


def saved_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days on which new models were saved."""
    return sorted(dt.date.fromisoformat(n.removeprefix("day=")) for n in names_in(spark, path) if n.startswith("day="))


def scores_table(out: str | Store) -> LiveTable:
    return Store.at(out).table(
        "environment_scores", "readtime timestamp, type string, model_day date, temperature double, pressure double, "
        "humidity double, predicted_current double, fetched_at timestamp, poll_id long", "readtime", ("readtime", "type"),
        ("fetched_at", "poll_id"))


def start_scoring(spark: SparkSession, source: str, models: str, out: str | Store, checkpoint: str, available_now: bool = False,
                  trigger: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Predict each machine type's current for the sensor polls that arrive in ``source``.

    A poll is scored with the newest models saved for the UTC day of its fetch or
    an earlier one. Of polls with the same reading time the one fetched last
    counts. Polls from before the first models have no scores.
    """
    table = scores_table(out)

    def handle(batch: DataFrame, writer: str, number: int) -> None:
        rows = decode.accepted_env(batch).withColumn("fetch_day", F.to_date("fetched_at"))
        saved = saved_days(spark, models)
        newest = [(d, max(m for m in saved if m <= d)) for (d,) in rows.select("fetch_day").distinct().collect()
                  if saved and saved[0] <= d]
        if not newest:
            return
        session = batch.sparkSession
        weights = session.read.schema(T.StructType([*MODELS.fields, T.StructField("day", T.DateType())])).parquet(models) \
            .where(F.col("day").isin([m for _, m in newest])).withColumnRenamed("day", "model_day")
        chosen = session.createDataFrame(newest, "fetch_day date, model_day date").join(weights, "model_day")
        scored = model.with_features(rows).join(F.broadcast(chosen), "fetch_day")  # one row a type and day of the batch
        table.append(scored.withColumn("predicted_current", model.dot("weights")), writer, number)

    stream = stream_table(spark, source, "env_polls", max_files_per_trigger)
    return start_batches(stream, handle, table.name, checkpoint, available_now, trigger)


def read_scores(spark: SparkSession, out: str | Store) -> DataFrame:
    """The newest score of every minute and machine type."""
    return scores_table(out).read(spark).drop("fetched_at", "poll_id")
