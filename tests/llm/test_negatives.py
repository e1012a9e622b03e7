"""Hard negatives against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector string, rank int"


def brute_force(rows, anchors, positives=5, count=10, share=(30, 90)):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(np.array([r[2] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        near = [p for p in order if labels[p] == labels[a] and p != a][:positives]
        for p in near:
            fits = [n for n in order if labels[n] != labels[a]
                    and share[0] * scores[p] <= 100 * scores[n] <= share[1] * scores[p]][:count]
            found |= {(ids[a], ids[p], i + 1, ids[n], scores[p], scores[n]) for i, n in enumerate(fits)}
    return found


def clustered(n: int, seed: int = 3):
    """Vectors around a few centres, with a large group of copies, some long vectors and some zeros."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, 8))
    group = draw.integers(0, 12, n)
    x = centres[group] / 3 + draw.normal(size=(n, 8)) * 0.05
    x[n // 2:n // 2 + n // 3] = x[5]
    x[:3] *= 100
    x[3:5] = 0
    label = np.where(draw.random(n) < 0.7, group % 4, draw.integers(0, 5, n))
    return [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(label, x.astype(np.float32), strict=True))]


@pytest.mark.parametrize(("leaf_rows", "fanout"), [(2048, 8), (20, 4), (50, 3)])
def test_against_brute_force(spark, leaf_rows, fanout):
    rows = clustered(900)
    odd = [(2000, 1, None), (2010, None, rows[0][2]), (2020, 1, [float("nan")] * 8), (2030, 1, [None] * 8), (2040, 1, []),
           (2050, 1, [1.0] * 7), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "clash", "clash", 0) for r in [*rows, *odd, rows[10]]], SCHEMA).repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, leaf_rows=leaf_rows, fanout=fanout).collect()
    expected = brute_force(rows, range(0, 900, 10))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_tree_leaves_out_far_subtrees_only():
    """On clustered rows most leaves are out of reach, and none that holds a fitting row."""
    x = np.floor(np.array([r[2] for r in clustered(3000)[5:]]) * 256).astype(np.int64)
    tree = negatives.Tree.grow(x[:500], 64)
    held = [negatives.Ranges.empty(p.shape[0] * p.shape[1], p.shape[1]) for p in tree.points]
    for level, (node, away) in zip(held, tree.descend(x), strict=True):
        level.add(node, negatives._squares(x), away)
    tree = negatives.Tree(tree.points, tuple(held))
    scores = x[:100] @ x.T
    low, high = np.sort(scores, axis=1)[:, -200], np.sort(scores, axis=1)[:, -100]
    reached = tree.reachable(x[:100], low, high)
    fits = (scores >= low[:, None]) & (scores <= high[:, None])
    leaf = tree.leaf(x)
    assert all(reached[q, leaf[fits[q]]].all() for q in range(100))
    assert reached.mean() < 0.5


def test_few_rows(spark):
    """Fewer positives than asked for, none at all, negative scores, and an empty table."""
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.5, 0.5]), (3, 2, [-1.0, 0.0]), (4, 3, [0.1, 0.9])]
    table = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    found = negatives.hard_negatives(table, F.lit(True))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(5))
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
