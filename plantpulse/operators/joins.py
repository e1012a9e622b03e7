"""Small join sides, computed once and of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantpulse.session import fresh_dir


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a join side that is never broadcast.

    Spark judges a side by the size of its files. Machine lists hardly differ from
    sweep to sweep, so their files are hundreds of times smaller than their rows,
    and Spark would gather gigabytes on the driver to broadcast them.
    """
    return df.hint("merge")


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage once and read back.

    Spark then knows the table's true size: it broadcasts the table within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it. For sides
    with few rows by their nature (one per minute, file or machine type) that
    come from a costly plan over much larger input. Also for decoded rows that a
    job reads more than once: a few narrow columns instead of the bodies.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
