"""Streaming jobs end equal to their batch definitions; merges are idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F
from plantpulse.plans import environment, machines
from plantpulse.session import fresh_dir
from plantpulse.sources.tables import SCHEMAS, read_table, table_path
from plantpulse.streaming import aggregates

from tests.conftest import rows_of


def same(a, b, round_cols=()):
    """Equal as multisets of rows (doubles in ``round_cols`` to 9 decimals)."""
    for c in round_cols:
        a = a.withColumn(c, F.round(c, 9))
        b = b.withColumn(c, F.round(c, 9))
    return rows_of(a) == rows_of(b.select(*a.columns))


def test_relay_log_reads_as_a_stream(spark, sf001):
    from plantpulse.streaming import relay

    out = fresh_dir(spark, "test-relay")
    relay.start_relay(spark, sf001, f"{out}/log", f"{out}/cp", available_now=True).awaitTermination()
    seen = []
    query = (relay.read_relay_stream(spark, f"{out}/log", "environment").writeStream
             .foreachBatch(lambda df, _: seen.append(df.count()))
             .option("checkpointLocation", f"{out}/cp-read").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(seen) == read_table(spark, sf001, "env_polls").select("poll_id").distinct().count()


def read_files(spark, folder, name):
    """A table as its files have it, like a stream's batch."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def test_polls_of_one_file_are_decoded_by_many_tasks(spark, monkeypatch):
    """Made-up polls that arrive in one partition, as those of a large file do."""
    parts = []
    monkeypatch.setattr(aggregates.decode, "accepted_readings", lambda polls, columns: parts.append(polls.rdd.getNumPartitions()))
    monkeypatch.setattr(aggregates, "land", lambda *_: [])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would stay together
    try:
        aggregates.land_readings(spark.range(100).withColumnRenamed("id", "poll_id").coalesce(1), None, "job", 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts == [4]
