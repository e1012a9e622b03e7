"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Rows are indexed by a multiway tree. Each inner node has a few split points, and
a row belongs to the nearest. For every split point and subtree, the node stores
the range of distances between the point and the subtree's rows. A search knows
how far from the anchor its results can lie, an annulus; subtrees whose ranges
don't meet it are left out. What remains is compared in full, so the result is
exact. Scores are inner products of vectors in whole numbers, which have no
rounding errors and therefore the same ties everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpulse.llm.common import materialise
from plantpulse.session import ship_package

SAMPLE = 4096  # rows that split points are drawn from; their scores also bound each search from the start
FANOUT = 8
LEAF_ROWS = 2048  # rows compared at once; a leaf with more has several blocks
MOST_LEAVES = 4096
SCALE = 256
LARGEST = 1 << 28  # entries in whole numbers end here
ANY = 1 << 62  # beyond every score
CHUNK = 64  # searches handled at once


@dataclass(frozen=True)
class Ranges:
    """What a level's subtrees hold: row counts, least and greatest squared length, distances to their parent's points."""

    rows: np.ndarray
    norms: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def empty(cls, nodes: int, fanout: int) -> Ranges:
        return cls(np.zeros(nodes, np.int64), np.tile([np.inf, -np.inf], (nodes, 1)), np.full((nodes, fanout), np.inf),
                   np.full((nodes, fanout), -np.inf))

    def add(self, node: np.ndarray, squares: np.ndarray, away: np.ndarray) -> None:
        np.add.at(self.rows, node, 1)
        np.minimum.at(self.norms[:, 0], node, squares)
        np.maximum.at(self.norms[:, 1], node, squares)
        np.minimum.at(self.near, node, away)
        np.maximum.at(self.far, node, away)


@dataclass(frozen=True)
class Tree:
    """Split points by level, each an array of (nodes, fanout, entries), and the ranges of their subtrees.

    The subtree of a node's i-th point has the number node * fanout + i on the
    next level; on the last it is a leaf.
    """

    points: tuple[np.ndarray, ...]
    ranges: tuple[Ranges, ...] = ()

    @classmethod
    def grow(cls, sample: np.ndarray, leaves: int, fanout: int = FANOUT) -> Tree:
        """Draw the split points of every node from the sample's rows that fall into it, far from each other."""
        points, inside = [], np.zeros(len(sample), np.int64)
        while fanout ** len(points) < leaves:
            here = [sample[inside == node] for node in range(fanout ** len(points))]
            points.append(np.stack([_spread(rows if len(rows) else sample[:1], fanout) for rows in here]))
            inside = inside * fanout + _distances(sample, points[-1][inside]).argmin(axis=1)
        return cls(tuple(points))

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level: each row's subtree, and its distances to all points of the node above."""
        node = np.zeros(len(vectors), np.int64)
        for points in self.points:
            away = _distances(vectors, points[node])
            node = node * points.shape[1] + away.argmin(axis=1)
            yield node, away

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for node, _ in self.descend(vectors):
            pass
        return node

    def reachable(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each search (row) the leaves (columns) that can hold a row with a score between low and high."""
        squares = _squares(vectors)[:, None]
        alive = (low <= high)[:, None]
        for points, held in zip(self.points, self.ranges, strict=True):
            # |q - x|^2 = |q|^2 + |x|^2 - 2 score, so scores between low and high lie in an annulus around q
            slack = 1 + 1e-7 * np.sqrt(np.maximum(held.norms[:, 1], 0).max() + squares)  # covers rounding errors
            outer = np.sqrt(np.maximum(squares + held.norms[:, 1] - 2.0 * low[:, None], 0)) + slack
            inner = np.sqrt(np.maximum(squares + held.norms[:, 0] - 2.0 * high[:, None], 0)) - slack
            flat = points.reshape(-1, points.shape[2])
            away = np.sqrt(np.maximum(squares + _squares(flat) - 2.0 * _scores(vectors, flat), 0))
            away = np.repeat(away.reshape(len(vectors), *points.shape[:2]), points.shape[1], axis=1)
            meets = (away - outer[:, :, None] <= held.far) & (away + outer[:, :, None] >= held.near) \
                & (away + held.far >= inner[:, :, None])
            alive = np.repeat(alive, points.shape[1], axis=1) & meets.all(axis=2)
        return alive


def _squares(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(float) ** 2).sum(axis=1)


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: in doubles if they suffice, which is much faster."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    return left @ right.T if largest >= 1 << 53 else (left.astype(float) @ right.T.astype(float)).astype(np.int64)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each vector to each of its own points."""
    return np.sqrt(((vectors[:, None, :] - points).astype(float) ** 2).sum(axis=2))


def _spread(rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the rows, each the farthest from those before it; rows repeat if there are too few."""
    chosen, away = [0], _distances(rows, rows[None, 0])[:, 0]
    while len(chosen) < count:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(rows, rows[None, chosen[-1]])[:, 0])
    return rows[chosen]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k best fitting rows, best first; ties go to the smaller id."""
    some = np.flatnonzero(fits)
    if len(some) > 4 * k:
        some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _measured(rows: DataFrame, tree: Tree) -> Tree:
    """The tree with the ranges of all rows: what each task finds on its own share is combined by Spark."""
    sizes = [p.shape[0] * p.shape[1] for p in tree.points]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Ranges.empty(n, p.shape[1]) for n, p in zip(sizes, tree.points, strict=True)]
        for batch in batches:
            for first in range(0, len(batch), LEAF_ROWS):
                vectors = _matrix(batch.column(0).slice(first, LEAF_ROWS))
                for level, (node, away) in zip(held, tree.descend(vectors), strict=True):
                    level.add(node, _squares(vectors), away)
        for number, level in enumerate(held):
            node, point = np.nonzero(np.repeat(level.rows[:, None] > 0, level.near.shape[1], axis=1))
            yield pa.RecordBatch.from_pydict({
                "level": np.full(len(node), number), "node": node, "point": point, "n": level.rows[node],
                "short": level.norms[node, 0], "long": level.norms[node, 1], "near": level.near[node, point],
                "far": level.far[node, point]})

    found = rows.select("vector").mapInArrow(
        measure, "level long, node long, point long, n long, short double, long double, near double, far double") \
        .groupBy("level", "node", "point").agg(F.sum("n"), F.min("short"), F.max("long"), F.min("near"), F.max("far")).collect()
    held = [Ranges.empty(n, p.shape[1]) for n, p in zip(sizes, tree.points, strict=True)]
    for level, node, point, n, short, long, near, far in found:
        held[level].rows[node] = n
        held[level].norms[node] = short, long
        held[level].near[node, point], held[level].far[node, point] = near, far
    return Tree(tree.points, tuple(held))


@dataclass(frozen=True)
class Index:
    """Rows (block, id, label, vector); a leaf's blocks are numbered from ``first[leaf]`` to ``first[leaf + 1]``."""

    rows: DataFrame
    tree: Tree
    first: np.ndarray
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]


def build_index(rows: DataFrame, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> Index:
    """Index all rows (id, label, vector). Split points come from a sample of at most ``SAMPLE`` rows."""
    n = rows.count()
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow().combine_chunks()
    ids, labels = (drawn[c].to_numpy() for c in ("id", "label"))
    vectors = np.concatenate([_matrix(c) for c in drawn["vector"].chunks])
    tree = _measured(rows, Tree.grow(vectors, min(-(-n // leaf_rows), MOST_LEAVES), fanout))
    counts = tree.ranges[-1].rows if tree.points else np.array([n])
    blocks = -(-counts // leaf_rows)
    first = np.concatenate(([0], np.cumsum(blocks)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, LEAF_ROWS) for at in range(0, len(batch), LEAF_ROWS)):
                leaf = tree.leaf(_matrix(part.column(3)))
                block = first[leaf] + part.column(0).to_numpy() % blocks[leaf]
                yield pa.RecordBatch.from_arrays([pa.array(block), *part.columns[1:]], ["block", "id", "label", "vector"])

    hashed = rows.select(F.abs(F.xxhash64("id") % (1 << 40)).alias("hash"), "id", "label", "vector")
    placed = hashed.mapInArrow(place, "block long, id long, label long, vector array<int>")
    return Index(materialise(placed, "tree-blocks"), tree, first, (ids, labels, vectors))


def search(index: Index, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same or of other labels for every range of scores: (anchor, target, id, score, rank).

    ``asked`` has the columns anchor, label, vector, low and high; the last two
    are arrays with the lowest and highest score of each target.
    """
    ids, labels, vectors = index.sample

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Raise each range's low end to its k-th best score in the sample, and find the blocks it can reach."""
        for part in (b.slice(at, CHUNK) for b in batches for at in range(0, len(b), CHUNK)):
            own, label, vector = part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2))
            count = np.array([len(x) for x in part.column(3)])
            row = np.repeat(np.arange(len(part)), count)
            low, high = (part.column(c).flatten().to_numpy().copy() for c in (3, 4))
            scores = _scores(vector, vectors)
            other = ((label[:, None] == labels) == same_label) & (own[:, None] != ids)
            for i, r in enumerate(row):
                best = _best(scores[r], ids, other[r] & (scores[r] >= low[i]) & (scores[r] <= high[i]), k)
                if len(best) == k:
                    low[i] = scores[r][best[-1]]
            reached = np.zeros((len(part), len(index_first) - 1), bool)
            np.logical_or.at(reached, row, tree.reachable(vector[row], low, high))
            blocks = [np.concatenate([np.arange(index_first[x], index_first[x + 1]) for x in np.flatnonzero(r)] or [row[:0]])
                      for r in reached]
            lows = np.split(low, np.cumsum(count)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.list_(pa.int64())), *part.columns[:3], pa.array(lows, pa.list_(pa.int64())), part.column(4)],
                ["blocks", "anchor", "label", "vector", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare searches with the rows of their block, which come first."""
        block, held, rows = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(2)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True) if len(keys) else []:
                part = batch.slice(low, high - low)
                if keys[low, 0] != block:
                    block, held, rows = keys[low, 0], [], None
                if keys[low, 1] == 0:
                    held.append((part.column(2).to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4))))
                    continue
                rows = rows or tuple(np.concatenate(x) for x in zip(*held, strict=True))
                for at in range(0, len(part), CHUNK):
                    yield _compared(part.slice(at, CHUNK), *rows, same_label, k)

    tree, index_first = index.tree, index.first
    kind = "anchor long, label long, vector array<int>, low array<long>, high array<long>"
    nothing = F.lit(None).cast("array<long>")
    searches = asked.select("anchor", "label", "vector", "low", "high").mapInArrow(narrow, f"blocks array<long>, {kind}") \
        .select(F.explode("blocks").alias("block"), F.lit(1).alias("side"), "anchor", "label", "vector", "low", "high")
    rows = index.rows.select("block", F.lit(0).alias("side"), F.col("id").alias("anchor"), "label", "vector",
                             nothing.alias("low"), nothing.alias("high"))
    found = rows.unionByName(searches).repartition("block").sortWithinPartitions("block", "side") \
        .mapInArrow(compare, "anchor long, target int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _compared(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool,
              k: int) -> pa.RecordBatch:
    """Best rows of one block for each target of a few searches."""
    own, label = asked.column(2).to_numpy(), asked.column(3).to_numpy()
    scores = _scores(_matrix(asked.column(4)), vectors)
    other = ((label[:, None] == labels) == same_label) & (own[:, None] != ids)
    found = [(np.zeros(0, np.int64),) * 4]
    for r, (low, high) in enumerate(zip(asked.column(5).to_pylist(), asked.column(6).to_pylist(), strict=True)):
        for target, (least, most) in enumerate(zip(low, high, strict=True)):
            best = _best(scores[r], ids, other[r] & (scores[r] >= least) & (scores[r] <= most), k)
            found.append((np.full(len(best), own[r]), np.full(len(best), target), ids[best], scores[r][best]))
    anchor, target, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([anchor, target.astype(np.int32), near, score], ["anchor", "target", "id", "score"])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   share: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = SCALE, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    Positives are the rows of the anchor's label with the highest scores;
    negatives the highest-scoring rows of other labels whose score is between
    ``share`` percent of the positive's. Ties go to the smaller key. Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A vector's entry x is read as floor(scale * x), within 2^28; scores are inner
    products of these. ``label`` holds whole numbers. Rows with a null key, label
    or vector, an entry that is null, NaN or infinite, no entries, or a length
    other than most rows' (the longer ones in a tie) take no part. Of rows with
    equal keys one counts, with the smallest label, then vector.
    """
    spark = rows.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("asks")) \
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0)) \
        .groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "asks")).alias("row")).select("id", "row.*")
    kept = materialise(kept, "labelled-vectors")
    size = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    kept = kept.filter(F.size("vector") == size["size"])
    index = build_index(kept, leaf_rows, fanout)
    anchors = kept.filter("asks").select(F.col("id").alias("anchor"), "label", "vector")
    everything = anchors.withColumns({"low": F.array(F.lit(-ANY)), "high": F.array(F.lit(ANY))})
    near = search(index, everything, True, positives) \
        .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    near = materialise(near, "positives")
    least, most = (F.lit(s).cast("long") for s in share)
    low = F.transform("positives", lambda p: -F.floor(-p["score"] * least / 100))
    high = F.transform("positives", lambda p: F.floor(p["score"] * most / 100))
    found = search(index, anchors.join(near, "anchor").withColumns({"low": low, "high": high}), False, negatives)
    return found.join(near, "anchor").withColumn("positive", F.get("positives", F.col("target"))).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
