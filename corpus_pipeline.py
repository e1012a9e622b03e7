"""From raw documents to a training corpus: filtered, deduplicated, mixed and sharded.

Each stage takes (spark, docs, folder), where ``docs`` are the rows that the
stage before has kept and ``folder`` holds the tables labels and benchmark.
Between stages the rows are written as Parquet, so a lost executor costs only
the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.llm import contamination, mixing, quality, shards, similar
from plantpulse.llm.common import materialise, table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are badly written or toxic."""
    return quality.worth_keeping(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of similar texts."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return contamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources, so that any stretch of the corpus has the target mixture."""
    return mixing.in_mixed_order(docs, mixing.smoothed_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a shard, and a slot there in the order of the mixture."""
    return shards.shard_files(docs)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
