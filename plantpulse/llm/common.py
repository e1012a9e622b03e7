"""Shared steps: durable intermediate tables, row numbers and row keys."""

from __future__ import annotations

import functools
import operator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpulse.llm.textscan import FILTER_BITS
from plantpulse.session import fresh_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage (a lost executor does not repeat earlier steps) and
    tells Spark the table's size, so that joins choose their strategy from it.
    Shuffle files of the write are freed as soon as it has ended.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for every 64-bit hash in a column, folded to a fixed size.

    Tasks use it to pass over most rows that a later join would drop. It stays
    as small for any number of hashes; with very many it lets more rows pass.
    """
    bits = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    words = hashes.select((bits / 64).cast("int").alias("w"),
                          F.call_function("shiftleft", F.lit(1).cast("long"), (bits % 64).cast("int")).alias("b")) \
        .groupBy("w").agg(F.bit_or("b").alias("b")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words["w"].to_numpy()] = words["b"].to_numpy()
    return out.view(np.uint64)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition: each left column equals its right column; null equals null."""
    return functools.reduce(operator.and_, (left[a].eqNullSafe(right[b]) for a, b in columns.items()))


def numbered(df: DataFrame, group: Column, order: list[Column], name: str, part: Column | None = None,
             parts: int = 256) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps inside every group.

    A group may hold most rows, so it is cut into ``parts`` by a hash of the
    order columns (or by ``part``, in whose order numbers then rise). Parts
    are numbered on their own and start where the parts before them end.
    """
    g, p, start = (free_name(df, x) for x in ("_group", "_part", "_start"))
    part = F.pmod(F.xxhash64(*order), F.lit(parts)) if part is None else part
    keyed = df.withColumns({g: group, p: part})
    sizes = keyed.groupBy(g, p).agg(F.count(F.lit(1)).alias(start))
    before = Window.partitionBy(g).orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(g).alias("g"), F.col(p).alias("p"),
                          F.coalesce(F.sum(start).over(before), F.lit(0)).alias("s"))
    inside = F.row_number().over(Window.partitionBy(g, p).orderBy(*order)) - 1
    ranked = keyed.withColumn(start, inside)
    return (ranked.join(starts, ranked[g].eqNullSafe(starts["g"]) & ranked[p].eqNullSafe(starts["p"]))
            .withColumn(name, (F.col(start) + F.col("s")).cast("long"))
            .select(*df.columns, name))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
