"""Whiten embeddings: uncorrelated components of unit variance.

Vectors are read in fixed point, so that Spark's sums over all rows are exact
integers and the covariance doesn't depend on how the rows are partitioned. The
covariance has as many rows as a vector has entries; it is split on the driver
by spectral divide and conquer. The polar factor of the shifted covariance tells
directions of more variance than the shift from those of less, and either side
is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import materialise, table
from plantpulse.session import ship_package

COMPONENTS = 8
LARGEST = 1 << 40  # entries in fixed point end here
SLICE = 4096  # rows multiplied at once


@dataclass(frozen=True)
class FixedPoint:
    """An entry c is read as floor(scale * c) + zero."""

    scale: int = 1024
    zero: int = 100_000

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Vectors of equal length as rows of integers."""
        values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
        return np.clip(np.floor(values * self.scale) + self.zero, -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def polar(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors."""
    n, x = len(a), a / np.linalg.norm(a)
    least = np.finfo(float).eps / n  # below the smallest singular value, unless x is singular
    for _ in range(60):
        s = least * least
        d = np.cbrt(4 * (1 - s) / (s * s))
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(8 - 4 * d + 8 * (2 - s) / (s * root), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factor = np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(n))))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * factor[:n] @ factor[n:].T
        after = (after + after.T) / 2
        change, x = np.linalg.norm(after - x), after
        least = min(least * (p + q * s) / (1 + r * s), 1.0)
        if change < 1e-14 * n:
            break
    return x


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, largest entry positive."""
    vectors = _split(a, np.linalg.norm(a))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    sign = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))])
    return values[order], vectors * sign


def _split(a: np.ndarray, norm: float) -> np.ndarray:
    """Orthonormal basis in which ``a`` is diagonal, up to rounding errors of ``norm``."""
    n, tiny = len(a), 4 * np.finfo(float).eps * norm
    if n == 1 or np.abs(a - np.diag(np.diag(a))).max() <= tiny / n:
        return np.eye(n)
    mean, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / n
    best = None
    for shift in (0, 0.13, -0.13, 0.29, -0.29, 0.41, -0.41):  # another one if a component's variance equals the shift
        projector = (polar(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        k = int(round(np.trace(projector)))
        if not 0 < k < n:
            continue
        basis = np.linalg.qr(projector @ np.random.default_rng(n).normal(size=(n, k)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        rest = np.abs(basis[:, k:].T @ a @ basis[:, :k]).max()
        if best is None or rest < best[0]:
            best = rest, basis, k
        if rest <= n * tiny:
            break
    if best is None:  # all variances are equal to within rounding
        return np.eye(n)
    _, basis, k = best
    inside = lambda b: (b.T @ a @ b + (b.T @ a @ b).T) / 2
    return np.hstack([b @ _split(inside(b), norm) for b in (basis[:, :k], basis[:, k:])])


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the fitted vectors and their leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened rows, and each row's squared distance to the mean times n squared (None beyond 64 bits)."""
        wide = max(self.n * int(np.abs(x).max(initial=0)), *map(abs, self.sums.tolist()), 1) >= 1 << 61
        far = self.n * x.astype(object if wide else np.int64) - self.sums.astype(object if wide else np.int64)
        if wide or int(np.abs(far).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
            squares = [int(s) if s < 1 << 63 else None for s in (far.astype(object) ** 2).sum(axis=1)]
        else:
            squares = (far * far).sum(axis=1).tolist()
        return (far / self.n).astype(float) @ self.vectors / np.sqrt(self.values), squares


def _sums(vectors: DataFrame, encoding: FixedPoint) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                part = encoding.matrix(batch.column(1)).sum(axis=0).astype(object)
                n, total = n + len(batch), part if total is None else total + part
        if n:
            yield _table(i=range(len(total)), n=[n] * len(total), s=total)

    rows = vectors.mapInArrow(add, "i int, n long, s decimal(38,0)").groupBy("i").agg(F.sum("n"), F.sum("s")).orderBy("i").collect()
    return (rows[0][1] if rows else 0), np.array([int(r[2]) for r in rows], object)


def _products(vectors: DataFrame, encoding: FixedPoint, centre: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two entries, less a whole number near their mean."""
    upper = np.triu_indices(len(centre))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                y = encoding.matrix(batch.column(1).slice(first, SLICE)) - centre
                if np.abs(y).max() < 1 << 20:  # then sums of products are exact in doubles too
                    part = (y.astype(float).T @ y.astype(float)).astype(np.int64).astype(object)
                else:
                    part = y.astype(object).T @ y.astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield _table(i=upper[0], j=upper[1], s=total[upper])

    out = np.zeros((len(centre), len(centre)), object)
    for i, j, s in vectors.mapInArrow(add, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s")).collect():
        out[i, j] = out[j, i] = int(s)
    return out


def _table(s: np.ndarray, **columns) -> pa.RecordBatch:
    kinds = {"n": pa.int64()}
    arrays = {name: pa.array(list(values), kinds.get(name, pa.int32())) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({**arrays, "s": pa.array([Decimal(int(v)) for v in s], pa.decimal128(38, 0))})


def fit(vectors: DataFrame, encoding: FixedPoint, k: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors, rows (id, vector) of one length; None without rows.

    Components without variance, up to rounding, are left out.
    """
    n, sums = _sums(vectors, encoding)
    if not n:
        return None
    centre = np.array([int(s) // n for s in sums], np.int64)
    left = sums - n * centre.astype(object)
    exact = n * _products(vectors, encoding, centre) - np.outer(left, left)  # n squared times the covariance
    covariance = np.array([[float(v) for v in row] for row in exact]) / float(n) ** 2
    trace = np.trace(covariance)
    if not trace:
        return Whitening(n, sums, np.ones(0), np.zeros((len(sums), 0)), np.zeros(0))
    values, axes = components(covariance)
    k = min(k, int((values > 1e-13 * trace).sum()))
    return Whitening(n, sums, values[:k], axes[:, :k], values[:k] / trace)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = COMPONENTS,
           encoding: FixedPoint = FixedPoint()) -> DataFrame:
    """Whitened components of every vector, in long form.

    Columns: the key, component (from 1, by falling variance), n (vectors fitted
    on), deviation (sum of squares of n * x - sums; null beyond 64 bits),
    whitened, explained (share of the variance) and identity_error (largest
    difference between the covariance of the whitened vectors and the identity).

    Vectors that are null, empty, hold null, NaN or infinity, or differ in length
    from most (the shorter ones in a tie) take no part. Vectors that are all
    equal have no components and return no rows. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")) \
        .filter(finite & (F.size("vector") > 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("vector") == (size["size"] if size else 0))
    model = fit(rows, encoding, k)
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, deviation long, whitened array<double>"
    if model is None:
        white = spark.createDataFrame([], columns)
        n, explained, error = 0, [], 0.0
    else:
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    values, squares = model.apply(encoding.matrix(batch.column(1)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(squares, pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
                        ["id", "deviation", "whitened"])

        white = materialise(rows.mapInArrow(apply, columns), "whitened")
        n, explained, error = model.n, model.explained.tolist(), _identity_error(white, len(model.values))
    shares = F.array(*[F.lit(e) for e in explained]).cast("array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _identity_error(white: DataFrame, k: int) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if not pairs:
        return 0.0
    w = F.col("whitened")
    found = white.agg(*[F.avg(w[i]) for i in range(k)], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
    return max(abs(found[k + at] - found[i] * found[j] - (i == j)) for at, (i, j) in enumerate(pairs))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whiten(table(spark, folder, "embeddings"))
