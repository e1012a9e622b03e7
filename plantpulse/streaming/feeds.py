"""Decoded readings as Arrow files, for dashboards and notebooks that read them without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.decode import ENV_COLUMNS, classify_env_polls
from plantpulse.sources import arrowfiles
from plantpulse.sources.tables import stream_table
from plantpulse.streaming.aggregates import ENVIRONMENT


def start_environment_feed(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = False,
                           trigger: str = "10 seconds", max_files_per_trigger: int | None = None, files: int = 4) -> StreamingQuery:
    """Append every accepted sensor poll to the Arrow files in ``out``, with up to ``files`` of them a batch.

    The stream keeps no state, so a poll that was delivered twice is in there
    twice; readers go by its poll_id.
    """
    arrowfiles.register(spark)
    polls = classify_env_polls(stream_table(spark, source, "env_polls", max_files_per_trigger))
    writer = polls.where(F.col("reason").isNull()).select(*ENV_COLUMNS).coalesce(files).writeStream.format("arrow_files") \
        .queryName("environment_feed").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out)


def read_environment_feed(spark: SparkSession, out: str) -> DataFrame:
    """The feed's polls, each once."""
    arrowfiles.register(spark)
    return spark.read.schema(ENVIRONMENT).format("arrow_files").load(out).select(*ENV_COLUMNS).dropDuplicates(["poll_id"])
