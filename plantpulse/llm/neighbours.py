"""Approximate nearest neighbours on shifted Hilbert curves.

Vectors are projected to a few dimensions, at random and with a random shift,
and ordered along a Hilbert curve, several times over. Vectors close to each
other tend to lie in the same or neighbouring windows of one order or another.
A query is compared with the windows around its place on each curve; the best
of all curves are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpulse.llm.common import materialise, table
from plantpulse.session import ship_package

CURVES = 4
DIMENSIONS, BITS = 6, 10  # of the projected vectors: 60 bits of curve position
WINDOW_ROWS = 4096
MOST_WINDOWS = 1024
BLOCK_WINDOWS = 4  # a window with more rows than so many should have is searched in blocks
SAMPLE = 64  # queries whose true neighbours set how many windows to search
RECALL = 0.97


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of grid cells (rows of unsigned coordinates) along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # turn each sub-cube back to the standard direction
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> b) & 1
    return place


@dataclass(frozen=True)
class Curves:
    """Projections of vectors whose norm is ``norm`` at most, and where each curve's windows begin.

    For the largest inner product to mean the smallest distance, stored vectors
    get one more coordinate that lifts all of them to the same norm. The few
    vectors that are longer have no place: they lie in every window.
    """

    norm: float
    axes: np.ndarray
    shifts: np.ndarray
    bounds: tuple[np.ndarray, ...] = ()

    @classmethod
    def draw(cls, size: int, norm: float, curves: int = CURVES, seed: int = 7) -> Curves:
        random = np.random.default_rng(seed)
        axes = [np.linalg.qr(random.normal(size=(size + 1, min(DIMENSIONS, size + 1))))[0] for _ in range(curves)]
        return cls(norm, np.stack(axes), random.uniform(0, 0.5, (curves, axes[0].shape[1])))

    def places(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Position of each vector (row) on each curve (column)."""
        squares = (vectors ** 2).sum(axis=1, keepdims=True)
        if stored:
            lifted = np.hstack((vectors, np.sqrt(np.maximum(self.norm ** 2 - squares, 0))))
        else:  # only a query's direction counts
            lifted = np.hstack((vectors * self.norm / np.sqrt(squares), np.zeros_like(squares)))
        cells = [((lifted @ a / self.norm + 1) / 4 + s) * (1 << BITS) for a, s in zip(self.axes, self.shifts, strict=True)]
        return np.stack([hilbert(np.clip(c, 0, (1 << BITS) - 1), BITS) for c in cells], axis=1)

    def windows(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        places = self.places(vectors, stored)
        return np.stack([np.searchsorted(b, p, "right") for b, p in zip(self.bounds, places.T, strict=True)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _placed(vectors: DataFrame, curves: Curves, stored: bool, windows: bool) -> DataFrame:
    """Add ``place``: position, or number of the window, on each curve; empty for stored vectors that lie in all."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(1))
                found = list((curves.windows if windows else curves.places)(vectors, stored))
                for i in np.flatnonzero((vectors ** 2).sum(axis=1) > curves.norm ** 2 * (1 + 1e-9)) if stored else []:
                    found[i] = found[i][:0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["id", "vector", "place"])

    return vectors.mapInArrow(add, "id long, vector array<double>, place array<long>")


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k best, best first; ties go to the smaller id."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _true_neighbours(stored: DataFrame, queries: list, k: int) -> DataFrame:
    """Exact neighbours of a few queries, from all vectors: (query, id, place)."""
    ids, matrix = np.array([q["id"] for q in queries]), np.array([q["vector"] for q in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, scores = batch.column(0).to_numpy(), matrix @ _matrix(batch.column(1)).T if len(batch) else matrix[:, :0]
            best = [_top(np.where(own == q, -np.inf, row), own, k) for q, row in zip(ids, scores, strict=True)]
            flat = np.concatenate(best)
            query = np.repeat(np.arange(len(ids)), [len(b) for b in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), batch.column(0).take(pa.array(flat)), pa.array(scores[query, flat]),
                 batch.column(2).take(pa.array(flat))], ["query", "id", "score", "place"])

    found = stored.mapInArrow(search, "query long, id long, score double, place array<long>").filter("id != query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _reach(stored: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """How many windows to either side a search must cover for this recall, by a sample of queries."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return 0
    place = {q["id"]: np.array(q["place"]) for q in sample}
    far = [int(np.abs(np.array(r["place"]) - place[r["query"]]).min()) if r["place"] else 0 for r in _true_neighbours(stored, sample, k).collect()]
    return int(np.quantile(far, recall, method="higher")) if far else 0


def _search(k: int) -> object:
    """Compare queries with the stored vectors of their window, which come first in the sorted rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, ids, vectors = None, [], []
        matrix = own = None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True) if len(keys) else []:
                if window != tuple(keys[low, :2]):
                    window, ids, vectors, matrix = tuple(keys[low, :2]), [], [], None
                part = batch.slice(low, high - low)
                if keys[low, 2] == 0:
                    ids.append(part.column(3).to_numpy())
                    vectors.append(_matrix(part.column(4)))
                elif ids:
                    if matrix is None:
                        matrix, own = np.concatenate(vectors), np.concatenate(ids)
                    queries = part.column(3).to_numpy()
                    best, score = [], []
                    for first in range(0, len(queries), 256):
                        some = queries[first:first + 256]
                        scores = _matrix(part.column(4).slice(first, 256)) @ matrix.T
                        scores[some[:, None] == own[None, :]] = -np.inf
                        for row in scores:
                            top = _top(row, own, k)
                            top = top[row[top] > -np.inf]
                            best.append(own[top])
                            score.append(row[top])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(3), pa.array(best, pa.list_(pa.int64())), pa.array(score, pa.list_(pa.float64()))],
                        ["query_id", "ids", "scores"])

    return search


def _merged(k: int) -> object:
    """Best neighbours of one query over all its windows; one found on several curves counts once."""

    def merge(found: pa.Table) -> pa.Table:
        ids, scores = (found[c].combine_chunks().flatten().to_numpy() for c in ("ids", "scores"))
        order = np.lexsort((-scores, ids))
        ids, scores = ids[order], scores[order]
        new = np.append(True, ids[1:] != ids[:-1])[:len(ids)]
        ids, scores = ids[new], scores[new]
        top = _top(scores, ids, k)
        return pa.table({"query_id": pa.array(np.full(len(top), found["query_id"][0].as_py())),
                         "rank": pa.array(np.arange(1, len(top) + 1), pa.int32()), "vec_id": ids[top], "score": scores[top]})

    return merge


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            curves: int = CURVES, recall: float = RECALL, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: (query_id, rank, vec_id, score).

    ``is_query`` marks the queries among the rows; a query is not its own
    neighbour. The search is as wide as a sample of queries needs to reach the
    recall; vectors without any structure take a search of nearly all rows. Rows
    are compared in windows of about ``window_rows`` rows of a curve; fuller ones, as
    around many vectors that nearly agree, are searched block by block.
    Rows whose key or vector is null, whose vector is zero, holds null, NaN or
    infinity, or differs in length from most, take no part. Ties go to the
    smaller key. Keys that repeat count once as a neighbour.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          is_query.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows = rows.filter(F.col("id").isNotNull() & finite).withColumn("norm", F.sqrt(squares)).filter("norm > 0")
    common = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max("norm").alias("norm"),
        F.percentile_approx("norm", 1 - 1 / MOST_WINDOWS, 10 * MOST_WINDOWS).alias("usual")) \
        .orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == common["size"])
    # Of equal vectors only the first k + 1 can be among the k neighbours of anything.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.select("id", "vector").withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    # One vector of a thousand times the usual length would leave all others in one cell.
    drawn = Curves.draw(common["size"], min(common["norm"], 2 * common["usual"]), curves)
    windows = int(min(MOST_WINDOWS, -(-common["n"] // window_rows)))
    shares = [i / windows for i in range(1, windows)]
    bounds = [np.zeros(0, np.int64)] * curves
    if shares:
        places = _placed(distinct, drawn, True, False)
        found = places.agg(*[F.percentile_approx(F.get("place", F.lit(c)), shares, 10 * MOST_WINDOWS) for c in range(curves)]).first()
        bounds = [np.array(b) for b in found]
    drawn = Curves(drawn.norm, drawn.axes, drawn.shifts, tuple(bounds))
    stored = materialise(_placed(distinct, drawn, True, True), "curve-windows")
    queries = materialise(_placed(rows.filter("asks").select("id", "vector"), drawn, False, True), "curve-queries")
    reach = _reach(stored, queries, k, recall)
    near = F.sequence(F.greatest(F.col("window") - reach, F.lit(0)), F.least(F.col("window") + reach, F.lit(windows - 1)))
    everywhere = stored.filter(F.size("place") == 0).select(
        "id", "vector", F.lit(0).alias("curve"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(windows - 1).cast("long"))).alias("window"))
    sides = stored.select("id", "vector", F.posexplode("place").alias("curve", "window")).unionByName(everywhere)
    asked = queries.select("id", "vector", F.posexplode("place").alias("curve", "window")) \
        .select("id", "vector", "curve", F.explode(near).alias("window"))
    if reach >= windows - 1:  # the first curve alone covers all rows
        sides, asked = sides.filter("curve = 0"), asked.filter("curve = 0")
    # Blocks of a window are numbered from window * 2^20; each query goes to all of them.
    most = BLOCK_WINDOWS * max(window_rows, common["n"] // windows)
    full = materialise(sides.groupBy("curve", "window").agg(F.ceil(F.count(F.lit(1)) / most).alias("blocks")).filter("blocks > 1"),
                       "full-windows")
    blocks, first = F.coalesce("blocks", F.lit(1)), F.col("window") * (1 << 20)
    sides = sides.join(full, ["curve", "window"], "left").select(
        "curve", (first + F.pmod(F.xxhash64("id"), blocks)).alias("window"), F.lit(0).alias("side"), "id", "vector")
    asked = asked.join(full, ["curve", "window"], "left").select(
        "curve", F.explode(F.sequence(first, first + blocks - 1)).alias("window"), F.lit(1).alias("side"), "id", "vector")
    compared = sides.unionByName(asked).repartition("curve", "window").sortWithinPartitions("curve", "window", "side") \
        .mapInArrow(_search(k), "query_id long, ids array<long>, scores array<double>")
    return compared.groupBy("query_id").applyInArrow(_merged(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
