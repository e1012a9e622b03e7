"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import free_name, numbered, table


def _bid(key: Column, shard: int, weight: float) -> Column:
    """A shard's bid for a record: the highest wins, in proportion to the weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("bid"), F.lit(shard).alias("shard"))


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0, 1, ...) of each record, by its key and the shards' weights alone.

    A shard that joins takes records only into itself, a shard that leaves
    (weight 0) gives away only its own. Null keys share one shard.
    """
    bids = [_bid(key, i, w) for i, w in enumerate(weights) if w > 0]
    if not bids:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_max(F.array(*bids))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot",
                  order: Sequence[Column] = (), part: Column | None = None) -> DataFrame:
    """Add each row's shard and its slot there (from 0, without gaps).

    Slots follow ``order`` (by default a hash of the key), inside ``part``
    where it is given. Rows that repeat a key lie in the same shard, in slots
    of their own. An input column named like one of the new ones is replaced.
    """
    df = df.drop(shard, slot)
    placed = df.withColumn(shard, rendezvous(df[key], weights))
    hashed = free_name(placed, "_hash")
    by = list(order) or [F.col(hashed), F.col(key)]
    return numbered(placed.withColumn(hashed, F.xxhash64(key)), F.col(shard), by, slot, part).drop(hashed)


def shard_files(docs: DataFrame, key: str = "doc_id", shards: int = 40) -> DataFrame:
    """Add shard and slot to rows read from files; slots follow the order of the files and of the rows in them.

    Rows that come from no files have no such order; theirs is by a hash of the key.
    """
    if not docs.inputFiles():
        return assign_shards(docs, key, [1.0] * shards)
    file, row = free_name(docs, "_file"), free_name(docs, "_row")
    placed = docs.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    return assign_shards(placed, key, [1.0] * shards, order=[F.col(row)], part=F.col(file)).drop(file, row)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place all documents in equally weighted shards; also where one more shard would put each.

    Null texts count as empty. Returns doc_id, size (UTF-8 bytes and 16 for the
    record's head), text_crc32, law, shard, slot and grown_shard.
    """
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(records, "doc_id", [1.0] * shards)
    return placed.withColumn("grown_shard", rendezvous(F.col("doc_id"), [1.0] * (shards + 1)))
