"""Live tables: repeated batches, compaction under readers and writers; several jobs on shared folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from plantpulse.plans import environment, machines
from plantpulse.sources.tables import read_table
from plantpulse.streaming import  relay, scoring
from plantpulse.streaming.live import LiveTable, Store, widened

from tests.conftest import rows_of

START = dt.datetime(2024, 5, 6, 12)


def batch(spark, *rows):
    """Rows (key, minutes after noon, value) of a small made-up table."""
    return spark.createDataFrame([(k, START + dt.timedelta(minutes=m), float(v)) for k, m, v in rows], "k string, t timestamp, v double")


@pytest.fixture
def table(tmp_path):
    return Store(str(tmp_path), keep_seconds=0).table("rows", "k string, t timestamp, v double", "t", ("k", "t"))


def values(spark, table):
    return sorted((r.k, r.v) for r in table.read(spark).collect())


def test_repeated_batches_add_nothing(spark, table):
    assert values(spark, table) == []
    table.append(batch(spark, ("a", 0, 1), ("b", 90, 1)), "job", 0)
    table.append(batch(spark, ("a", 0, 99)), "job", 0)  # a restarted job repeats its batch
    assert values(spark, table) == [("a", 1), ("b", 1)]
    table.append(batch(spark, ("a", 0, 2)), "other job", 0)
    table.append(batch(spark, ("c", 5, 3)), "job", 1)
    assert values(spark, table) == [("a", 2), ("b", 1), ("c", 3)]
    table.replace_hours(batch(spark, ("d", 1, 4)), [START.replace(tzinfo=dt.timezone.utc).timestamp() // 3600], "job", 2)
    assert values(spark, table) == [("b", 1), ("d", 4)]


def test_failed_write_leaves_nothing_behind(spark, table):
    table.append(batch(spark, ("a", 0, 1)), "job", 0)
    broken = batch(spark, ("b", 0, 1), ("c", 1, 1)).withColumn("v", F.when(F.col("k") == "c", F.raise_error(F.lit("disk"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="disk"):
        table.append(broken, "job", 1)
    assert values(spark, table) == [("a", 1)]
    table.append(batch(spark, ("b", 0, 1)), "job", 1)
    assert values(spark, table) == [("a", 1), ("b", 1)]


def test_compaction_and_a_batch_at_the_same_time(spark, table, monkeypatch):
    for i in range(3):
        table.append(batch(spark, ("a", 0, i), (f"b{i}", 1, i), ("late", 100 + i, i)), "job", i)
    write, waiting = LiveTable._write, [True]

    def overtaken(self, rows):
        """Another job's batch is published between compaction's reading and its own list."""
        parts = write(self, rows)
        if waiting:
            waiting.clear()
            table.append(batch(spark, ("a", 0, 7), ("new", 2, 7)), "job", 3)
        return parts

    monkeypatch.setattr(LiveTable, "_write", overtaken)
    table.compact(spark)
    assert values(spark, table) == [("a", 7), ("b0", 0), ("b1", 1), ("b2", 2), ("late", 0), ("late", 1), ("late", 2), ("new", 7)]
    assert len(table.listing(spark).parts) == 3  # one folder an hour, and the other job's


def test_old_folders_go_and_running_readers_finish(spark, tmp_path):
    def files(store):
        return len(glob.glob(f"{store.path}/rows/*/*/*.parquet"))

    patient, hasty = (Store(f"{tmp_path}/{s}", keep_seconds=s) for s in (600, 0))
    for store in (patient, hasty):
        table = store.table("rows", "k string, t timestamp, v double", "t", ("k", "t"))
        table.append(batch(spark, ("a", 0, 1)), "job", 0)
        reader = table.read(spark)
        for i in range(1, 15):
            table.append(batch(spark, ("a", 0, i)), "job", i)
            table.compact(spark)
        if store is patient:
            assert [r.v for r in reader.collect()] == [1.0]
            assert files(store) > 14
        else:
            assert files(store) <= 2
            assert len(os.listdir(f"{store.path}/rows/_live")) < 50  # with checksums
        assert values(spark, table) == [("a", 14)]


def test_spans():
    assert widened([(10, 20), (50, 60), (100, 100)], 10, 20) == [(0, 80), (90, 120)]


@pytest.fixture
def thirds(spark, sf001, tmp_path):
    """Both feeds in three files that each cover the whole week."""
    for feed in ("machine_polls", "env_polls"):
        polls = read_table(spark, sf001, feed)
        for i in range(3):
            polls.where(F.pmod("poll_id", F.lit(3)) == i).coalesce(1).write.parquet(f"{tmp_path}/in/{feed}-{i}.parquet")
    return f"{tmp_path}/in"


def forget_last_commit(checkpoint: str) -> None:
    """Make Spark repeat the last batch, as after a crash between writing and commit."""
    last = max((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_relay_repeats_a_batch_unnoticed(spark, sf001, thirds, tmp_path):
    log, seen = f"{tmp_path}/log", []

    def relay_and_read():
        relay.start_relay(spark, thirds, log, f"{tmp_path}/relay", available_now=True, max_files_per_trigger=1).awaitTermination()
        (relay.read_relay_stream(spark, log).writeStream.option("checkpointLocation", f"{tmp_path}/reader")
         .foreachBatch(lambda df, _: seen.extend((r.feed, r.poll_id) for r in df.collect()))
         .trigger(availableNow=True).start().awaitTermination())

    relay_and_read()
    forget_last_commit(f"{tmp_path}/relay")
    relay_and_read()
    expected = {(feed, r.poll_id) for feed, name in (("machine", "machine_polls"), ("environment", "env_polls"))
                for r in read_table(spark, sf001, name).select("poll_id").collect()}
    assert len(seen) == len(expected) and set(seen) == expected


def test_models_replaced_under_the_stream(spark, tmp_path):
    """Made-up sensor polls: a model saved between two batches serves from the second one on."""
    source, models = f"{tmp_path}/in", f"{tmp_path}/models"
    body = '{"humidity": ["2024-05-%sT10:0%d:00", 0], "pressure": ["x", 3], "temperature": ["x", 4]}'

    def poll(number, day, minute, fetch_day):
        rows = [(number, dt.datetime(2024, 5, fetch_day, 11), 200, body % (f"{day:02}", minute))]
        spark.createDataFrame(rows, "poll_id long, fetched_at timestamp, status int, body string").write.parquet(f"{source}/env_polls-{number}.parquet")

    def save(day, weight):
        rows = spark.createDataFrame([("lathe", [weight, 0.0, 0.0])], "type string, weights array<double>")
        scoring.save_models(rows, models, dt.date(2024, 5, day))

    poll(0, 5, 0, 5)  # before the first model
    stream = scoring.start_scoring(spark, source, models, str(tmp_path), f"{tmp_path}/c", trigger="100 milliseconds")
    try:
        stream.processAllAvailable()
        save(6, 10.0)
        poll(1, 6, 1, 6)
        stream.processAllAvailable()
        save(7, 20.0)
        poll(2, 6, 2, 7)
        poll(3, 6, 1, 7)  # corrects the first score
        poll(4, 6, 3, 6)  # arrives late, keeps the models of its day
        stream.processAllAvailable()
    finally:
        stream.stop()
    found = {r.readtime.minute: (r.model_day.day, round(r.predicted_current, 9)) for r in scoring.read_scores(spark, str(tmp_path)).collect()}
    assert found == {1: (7, 16.0), 2: (7, 16.0), 3: (6, 8.0)}
