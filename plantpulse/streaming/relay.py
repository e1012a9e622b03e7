"""Raw relay: land both feeds' responses, unparsed, in one append-only log.

Decoding and analysis then run as separate jobs that read the log as a
stream (``read_relay_stream``), so a bad parser release never loses input.
A redelivered copy of a poll repeats its fetch time, so it is enough to compare
a micro-batch with the log of the hours that it covers: no copy is kept, and no
poll is lost however late it comes.

Readers of the log see whole batches. A batch is written to a hidden folder,
which then gets its final name in one step; if a restarted relay repeats the
batch, that name exists and the published files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.sources.tables import stream_table
from plantpulse.streaming.live import HOUR, hadoop_path, hour_of, names_in, publish_folder, start_batches

RELAY_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
])
RELAY_COLUMNS = [f.name for f in RELAY_SCHEMA.fields]

def raw_feeds(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of raw rows tagged with their feed."""
    machines = stream_table(spark, source, "machine_polls", max_files_per_trigger).select(
        F.lit("machine").alias("feed"), "poll_id", "fetched_at", "status", "url", "body")
    env = stream_table(spark, source, "env_polls", max_files_per_trigger).select(
        F.lit("environment").alias("feed"), "poll_id", "fetched_at", "status",
        F.lit(None).cast("string").alias("url"), "body")
    return machines.unionByName(env)


def start_relay(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                available_now: bool = False, trigger: str = "10 seconds",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every distinct poll of both feeds to the Parquet log at ``log_path``."""
    def land(batch: DataFrame, writer: str, number: int) -> None:
        name = f"_batch={writer}-{number}"
        if name in names_in(spark, log_path):
            return
        rows = batch.dropDuplicates(["feed", "poll_id"]).withColumn(HOUR, hour_of(F.col("fetched_at"))).persist()
        try:
            new = rows.select(*RELAY_COLUMNS, HOUR)
            earlier = _logged_hours(batch.sparkSession, log_path, [r[0] for r in rows.select(HOUR).distinct().collect()])
            if earlier is not None:
                new = new.join(earlier, ["feed", "poll_id"], "left_anti")
            publish_folder(new.hint("rebalance", F.col(HOUR)), log_path, name, HOUR)
        finally:
            rows.unpersist()

    # readers can start before the first poll
    root, files = hadoop_path(spark, log_path)
    files.mkdirs(root)
    return start_batches(raw_feeds(spark, source, max_files_per_trigger), land, "relay_raw_payloads", checkpoint,
                         available_now, trigger)


def _logged_hours(spark: SparkSession, log_path: str, hours: list[int]) -> DataFrame | None:
    """Feed and id of the polls that the log holds for some hours; None if it has no such hour."""
    pattern, files = hadoop_path(spark, f"{log_path}/_batch=*/{HOUR}={{{','.join(map(str, hours))}}}")
    paths = [s.getPath().toString() for s in files.globStatus(pattern) or []]
    return spark.read.schema(RELAY_SCHEMA).parquet(*paths).select("feed", "poll_id") if paths else None


def read_relay(spark: SparkSession, log_path: str) -> DataFrame:
    """The log's content as a table."""
    return spark.read.schema(RELAY_SCHEMA).parquet(log_path).select(*RELAY_COLUMNS)


def read_relay_stream(spark: SparkSession, log_path: str, feed: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream for downstream jobs, optionally one feed only."""
    reader = spark.readStream.schema(RELAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(log_path).select(*RELAY_COLUMNS)
    return stream.where(F.col("feed") == feed) if feed else stream
