"""Declared schemas and readers for the raw tables.

Every table is read with its declared schema, so batch and streaming jobs
see the same columns and no inference job runs. Column pruning and filter
push-down reach the Parquet scan because the readers return plain scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantpulse.session import apply_runtime_conf

# One row per GET of one machine endpoint.
MACHINE_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("sweep_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One row per fetch of the machine list.
CATALOG_POLLS_SCHEMA = T.StructType([
    T.StructField("sweep_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One row per sweep: the poller that ran it.
SWEEP_POLLERS_SCHEMA = T.StructType([
    T.StructField("sweep_id", T.LongType()),
    T.StructField("poller_id", T.LongType()),
])

# One row per GET of the environment sensor.
ENV_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One row per line of an exported CSV file.
EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The id of each table. Its copies of a row share it, so every job gathers
# rows by it before counting them once.
ROW_KEYS = {
    "machine_polls": "poll_id",
    "catalog_polls": "sweep_id",
    "env_polls": "poll_id",
    "export_lines": "line_id",
}

SCHEMAS = {
    "machine_polls": MACHINE_POLLS_SCHEMA,
    "catalog_polls": CATALOG_POLLS_SCHEMA,
    "sweep_pollers": SWEEP_POLLERS_SCHEMA,
    "env_polls": ENV_POLLS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one raw table with its declared schema.

    Rows are shuffled on the table's id right after the scan. The removal of
    redelivered copies needs that shuffle anyway; done first, it also spreads
    the costly parsing evenly, whatever the number of files and row groups.

    Also pins the session settings the jobs rely on (UTC time zone,
    adaptive execution), whoever created the session.
    """
    apply_runtime_conf(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if name == "catalog_polls":
        # the lists compress so well that adaptive execution would leave their parsing to one task
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), ROW_KEYS[name])
    return df.repartition(ROW_KEYS[name]) if name in ROW_KEYS else df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of table ``name`` in ``folder``.

    The table's data are the paths matching ``<folder>/<name>*.parquet``:
    a single file, or folders of part files that collectors add over time
    (for example ``machine_polls-000042.parquet/``). Each newly seen file
    enters a micro-batch; the declared schema avoids inference.
    """
    apply_runtime_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
