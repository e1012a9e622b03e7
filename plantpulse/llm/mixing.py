"""Interleave sources at target weights with proportionate-fair scheduling."""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import free_name, materialise, numbered, table
from plantpulse.session import ship_package

BLOCK_ROWS = 32


def whole_shares(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights, which are not rounded."""
    if any(not w > 0 for w in weights):
        raise ValueError("target weights must be above 0")
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*(w.denominator for w in exact))
    return [int(w * unit) for w in exact]


def schedule(shares: Sequence[int], blocks: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Slots of all blocks: (number of the source, number of its block, slot, release, deadline).

    Block j of a source with n of D shares may start at floor(j D / n) and must
    end by ceil((j + 1) D / n). One slot serves one block, the one with the
    earliest deadline first, so after any slot each source that has blocks left
    is less than one block away from its target. ``blocks`` says how many each
    source has. Time grows with the blocks, memory only with the sources.
    """
    size = sum(shares)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:  # the slots until then belong to sources that have run out
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * size // shares[i]), i, j, release))
        deadline, i, j, release = heapq.heappop(ready)
        yield i, j, slot, release, deadline
        slot += 1
        if j + 1 < blocks[i]:
            heapq.heappush(waiting, ((j + 1) * size // shares[i], i, j + 1))


def smoothed_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Target weights: each source's share of rows to a power below 1, which favours small sources."""
    return {name: float(n) ** power for name, n in docs.groupBy(source).agg(F.count(F.lit(1))).collect()}


def _slots(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> DataFrame:
    """The schedule as a table: source, block, slot, release, deadline. One task writes it, a row for each block."""
    ship_package(spark)
    names = sorted(weights, key=lambda s: (s is None, s))
    shares, counts = whole_shares([weights[s] for s in names]), [blocks.get(s, 0) for s in names]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            for some in itertools.batched(schedule(shares, counts), 1 << 16):
                source, *numbers = zip(*some, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in source], pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                    ["s", "j", "at", "r", "d"])

    return materialise(spark.range(0, 1, 1, 1).mapInArrow(plan, "s string, j long, at long, r long, d long"), "mixture-slots")


def mix(docs: DataFrame, weights: Mapping[str | None, float], key: str = "doc_id", source: str = "source",
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the place of every row in the mixture: block, slot, release, deadline and place (in the block).

    Reading rows by (slot, place) gives the mixture. Rows of a source come in
    the order of a hash of their key and form blocks of ``block_rows``. When a
    source has run out, its slots stay empty and the others keep their
    proportions. No row is dropped or repeated. A null source is a source of its
    own; every source in the table needs a weight. An input column named like
    one of the new ones is replaced.
    """
    added = ["block", "slot", "release", "deadline", "place"]
    docs = docs.drop(*added)
    sizes = dict(docs.groupBy(source).agg(F.count(F.lit(1))).collect())
    unknown = [s for s in sizes if s not in weights]
    if unknown:
        raise ValueError(f"no target weight for {len(unknown)} sources, such as {unknown[0]}")
    plan = _slots(docs.sparkSession, weights, {s: -(-n // block_rows) for s, n in sizes.items()})
    hashed, number = free_name(docs, "_hash"), free_name(docs, "_number")
    rows = numbered(docs.withColumn(hashed, F.xxhash64(key)), F.col(source), [F.col(hashed), F.col(key)], number)
    rows = rows.withColumns({"block": F.floor(F.col(number) / block_rows), "place": F.col(number) % block_rows})
    placed = rows.join(plan, rows[source].eqNullSafe(plan["s"]) & (rows["block"] == plan["j"]), "left")
    changed = F.raise_error(F.lit("the table has more rows than when they were counted")).cast("long")
    return placed.withColumns({"slot": F.coalesce("at", changed), "release": F.col("r"), "deadline": F.col("d")}) \
        .select(*docs.columns, *added)


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float], key: str = "doc_id",
                   source: str = "source") -> DataFrame:
    """All rows, unchanged, in the order of the mixture.

    Written to files, the order runs through the files by name and through the
    rows of each.
    """
    kept = {c: free_name(docs, f"_{i}_{c}") for i, c in enumerate(docs.columns)}
    mixed = mix(docs.withColumnsRenamed(kept), weights, kept[key], kept[source])
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place") \
        .select(*[F.col(k).alias(c) for c, k in kept.items()])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture whose sources weigh in with the square root of their size."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mix(docs, smoothed_weights(docs))
