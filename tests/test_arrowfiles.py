"""The Arrow file source: round trips, failed tasks, repeated batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from plantpulse.sources import arrowfiles

SCHEMA = "id long, at timestamp, name string, list array<double>"


@pytest.fixture(scope="module")
def rows(spark):
    arrowfiles.register(spark)
    return spark.range(0, 1000, 1, 3).select("id", F.timestamp_seconds(F.col("id") * 1000).alias("at"), F.when(F.col("id") % 3 > 0, "é").alias("name"),
                                             F.array(F.col("id") / 7).alias("list"))


def read(spark, path):
    return spark.read.schema(SCHEMA).format("arrow_files").load(path)


def test_round_trip(spark, rows, tmp_path):
    path = f"{tmp_path}/out"
    assert read(spark, path).count() == 0
    for _ in range(2):
        rows.write.format("arrow_files").mode("append").save(path)
    assert rows_of(read(spark, path)) == rows_of(rows.union(rows))
    assert ds.dataset(path, format="ipc").to_table().num_rows == 2000  # without Spark


def test_failed_task_leaves_nothing(spark, rows, tmp_path):
    path = f"{tmp_path}/out"
    broken = rows.withColumn("id", F.when(F.col("id") == 900, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up for the test"):
        broken.write.format("arrow_files").mode("append").save(path)
    assert read(spark, path).count() == 0
    assert [name for name in os.listdir(path) if name != "_drafts"] == []


def test_repeated_batch_adds_nothing(tmp_path):
    writer = arrowfiles._StreamWriter(f"{tmp_path}/out")
    for batch, ids in ((0, [1, 2]), (1, [3]), (1, [3]), (2, [])):  # the stream stopped before it noted batch 1
        tasks = [writer.write(iter([pa.record_batch({"id": [i]})])) for i in ids] + [writer.write(iter([]))]
        writer.commit(tasks, batch)
    assert sorted(ds.dataset(f"{tmp_path}/out", format="ipc").to_table()["id"].to_pylist()) == [1, 2, 3]
    assert os.listdir(f"{tmp_path}/out/_drafts") == []


def test_stream_goes_on_after_a_stop(spark, rows, tmp_path):
    for part in range(3):
        rows.where(F.col("id") % 3 == part).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{tmp_path}/in")
        stream.writeStream.format("arrow_files").option("checkpointLocation", f"{tmp_path}/_checkpoint").trigger(availableNow=True) \
            .start(f"{tmp_path}/out").awaitTermination()
    assert rows_of(read(spark, f"{tmp_path}/out")) == rows_of(rows)
