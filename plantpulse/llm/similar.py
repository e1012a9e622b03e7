"""Join texts whose word shingles are similar, by recursive splitting on shared tokens.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. The chosen-path join finds the links without comparing
all pairs:

1. In every run each set picks a sampled token of its own, the least of its
   shingles under a random order. Similar sets mostly pick the same one and
   meet in its bucket.
2. A bucket that is still large is split again on further sampled tokens, so
   a passage that many texts share does not bring them all together.
3. Sets that meet in a small bucket are compared by sketch. A run misses a link
   with a chance of about 1 - similarity. Splits add little to it, because each
   set goes on by two tokens: similar sets, which have most tokens in common,
   part for good only if they part on both.
4. Sets that may be linked form clusters. Inside each, all pairs are compared
   exactly, in blocks; only counts and spanning links leave the comparison.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import textscan
from plantpulse.llm.common import free_name, hash_filter, materialise, table
from plantpulse.llm.components import components
from plantpulse.session import ship_package

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999999
SKETCH = 64  # sampled tokens kept of each set
BUCKET = 128  # a bucket of more sets is split
DEPTH = 8  # splits at most; sets that still agree then are near copies
BLOCK = 400_000  # shingles compared with as many others at a time
SMALL = 200  # a smaller set counts as one of so many shingles there

_ORDERS = textscan.mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _word_sequences(found: textscan.Words) -> np.ndarray:
    """Hash of each text's words in their order; 0 for texts without words."""
    counts = found.counts()
    filled = np.flatnonzero(counts)
    out = np.zeros(found.n_texts, np.uint64)
    if len(filled):
        first = np.searchsorted(found.text, filled)
        place = (np.arange(len(found.hash)) - np.repeat(first, counts[filled])).astype(np.uint64)
        out[filled] = textscan.mix(np.add.reduceat(textscan.mix(found.hash + textscan.mix(place)), first))
    return out


def sketches(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: hash of its word sequence (0 if it has no words), number of shingles, sampled tokens."""
    same_words, sizes, tokens = [], [], []
    for _, column in textscan.chunks(texts):
        found = textscan.words(column)
        text, shingles = textscan.shingle_sets(found, words)
        size = np.bincount(text, minlength=found.n_texts)
        filled = np.flatnonzero(size)
        begin = np.searchsorted(text, filled)
        sampled = np.zeros((found.n_texts, SKETCH), np.uint32)
        for j, order in enumerate(_ORDERS if len(filled) else []):
            least = np.minimum.reduceat(shingles * order, begin)
            sampled[filled, j] = textscan.mix(least) >> np.uint64(32)
        same_words.append(_word_sequences(found))
        sizes.append(size)
        tokens.append(sampled)
    if not sizes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, SKETCH), np.uint32)
    return np.concatenate(same_words), np.concatenate(sizes), np.concatenate(tokens)


def _sketch_table(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, content, size, tokens): ``content`` is equal for texts with the same words in the same order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, size, tokens = sketches(batch.column(1), words)
            data = pa.array([t.tobytes() for t in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(content.view(np.int64)), pa.array(size), data],
                ["key", "content", "size", "tokens"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(sketch, "key long, content long, size long, tokens binary")


def buckets(sets: DataFrame, runs: int, limit: int, depth: int) -> DataFrame:
    """Small buckets of sets that share their sampled tokens: rows (bucket, node).

    ``sets`` has the columns node and tokens. All runs split side by side. A set
    alone in its bucket has no partner there. Large buckets of near copies are
    cut into parts; every part also gets one set of the bucket, drawn anew in
    each run, which links them.
    """
    token = "substring(tokens, 4 * ({}) + 1, 4)"
    rows = sets.select("node", F.explode(F.expr(
        f"transform(sequence(0, {runs - 1}), r -> xxhash64(r, {token.format('r')}))")).alias("bucket"), F.lit(None).cast("long").alias("was"))
    small = []
    for level in range(depth + 1):
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("was").alias("was"),
                                           F.min_by("node", F.xxhash64("node", "bucket")).alias("guide")).filter("n > 1")
        # A split that leaves most sets together has met near copies; more splits won't part them.
        dense = (F.col("n") > limit) & ((F.col("n") > F.col("was") * 0.7) | F.lit(level == depth))
        sizes = materialise(sizes.withColumn("dense", F.coalesce(dense, F.lit(False))), "bucket-sizes")
        rows = rows.drop("was")
        # Near copies go to parts by chance, which the bucket's guide links.
        done = rows.join(sizes.filter((F.col("n") <= limit) | F.col("dense")), "bucket") \
            .withColumn("parts", F.when(F.col("dense"), F.ceil(F.col("n") / limit)).otherwise(1))
        part = F.when(F.col("node") == F.col("guide"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)) \
            .otherwise(F.array(F.pmod(F.xxhash64("node", "bucket"), F.col("parts"))))
        small.append(materialise(done.select("node", "bucket", F.explode(part).alias("part"))
                                 .select(F.xxhash64("bucket", "part").alias("bucket"), "node"), "small-buckets"))
        large = sizes.filter((F.col("n") > limit) & ~F.col("dense"))
        if large.isEmpty():
            break
        # Each set goes on by two more tokens: what it loses by one that its partner lacks, it regains by the other.
        draw = [token.format(f"{runs} + pmod(xxhash64(bucket, {i}), {SKETCH - runs})") for i in (1, 2)]
        paths = f"array(xxhash64(bucket, 1, {draw[0]}), xxhash64(bucket, 2, {draw[1]}))"
        rows = materialise(rows.join(large, "bucket").select("bucket", "node", "n").join(sets, "node")
                           .select("node", F.explode(F.expr(paths)).alias("bucket"), F.col("n").alias("was")), "split-buckets")
    return functools.reduce(DataFrame.unionByName, small)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever a symmetric matrix of links connects: one for every row but the first of each group."""
    out, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        front = [root]
        while front:
            near = np.flatnonzero(linked[front.pop()] & left)
            left[near] = False
            out += [(root, int(i)) for i in near]
            front += near.tolist()
    return out


def _likely_links(similarity: float) -> object:
    """For one bucket: spanning links between sets whose sketches leave it open that they are similar."""
    # five standard errors below the threshold
    least = (similarity - 5 * math.sqrt(similarity * (1 - similarity) / SKETCH)) * SKETCH

    def compare(bucket: pa.Table) -> pa.Table:
        node = bucket["node"].to_numpy()
        tokens = np.frombuffer(b"".join(bucket["tokens"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        linked = np.stack([(tokens == row).sum(axis=1) >= least for row in tokens])
        links = np.array(_spanning(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    return compare


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of every set in ``a`` with every set in ``b``."""
    rows_a, rows_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b))
    values, codes = np.unique(np.concatenate((*a, *b)), return_inverse=True)
    code_a, code_b = codes[:len(rows_a)], codes[len(rows_a):]
    # Elements of one side only can't be shared.
    both = np.flatnonzero((np.bincount(code_a, minlength=len(values)) > 0) & (np.bincount(code_b, minlength=len(values)) > 0))
    place = np.full(len(values), -1)
    place[both] = np.arange(len(both))
    out = np.zeros((len(a), len(b)), np.float32)
    step = max(1, (8 << 20) // (len(a) + len(b)))
    for low in range(0, len(both), step):
        sides = []
        for rows, code, n in ((rows_a, code_a, len(a)), (rows_b, code_b, len(b))):
            at = place[code] - low
            some = (place[code] >= 0) & (at >= 0) & (at < step)
            side = np.zeros((n, min(step, len(both) - low)), np.float32)
            side[rows[some], at[some]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _exact_links(similarity: float) -> object:
    """For two blocks of a cluster: spanning links (b set), and per set the number of texts that it is linked to."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        left, right = (block.filter(pc.equal(block["side"], side)) for side in (0, 1))
        alone = block["low"][0] == block["high"][0]  # a block with itself
        right = left if alone else right
        a, b = ([np.frombuffer(s, np.uint64) for s in t["shingles"].to_pylist()] for t in (left, right))
        if not a or not b:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        shared = _overlaps(a, b)
        sizes = [np.array([len(s) for s in x], float) for x in (a, b)]
        linked = shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-6
        nodes = [t["node"].to_numpy() for t in (left, right)]
        copies = [t["copies"].to_numpy() for t in (left, right)]
        if alone:
            np.fill_diagonal(linked, False)
            pairs, count, node = _spanning(linked), linked @ copies[1], nodes[0]
        else:
            n = len(a)
            whole = np.zeros((n + len(b),) * 2, bool)
            whole[:n, n:], whole[n:, :n] = linked, linked.T
            pairs, count = _spanning(whole), np.concatenate((linked @ copies[1], linked.T @ copies[0]))
            node = np.concatenate(nodes)
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        some = np.flatnonzero(count)
        return pa.table({"a": np.concatenate((node[pairs[:, 0]], node[some])),
                         "b": pa.array(np.concatenate((node[pairs[:, 1]], np.zeros(len(some), np.int64))),
                                       mask=np.arange(len(pairs) + len(some)) >= len(pairs)),
                         "n": np.concatenate((np.zeros(len(pairs), np.int64), count[some].astype(np.int64)))})

    return compare


def _shingle_table(docs: DataFrame, key: str, text: str, words: int, members: DataFrame) -> DataFrame:
    """Shingles of the texts whose content is that of a cluster's member, and of few others: (node, content, shingles)."""
    mask = docs.sparkSession.sparkContext.broadcast(hash_filter(members, "content"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, column in textscan.chunks(batch.column(1)):
                content = _word_sequences(textscan.words(column))
                some = np.flatnonzero(textscan.passes(mask.value, content))
                text, shingles = textscan.shingle_sets(textscan.words(column.take(pa.array(some))), words)
                begin = np.searchsorted(text, np.arange(len(some) + 1))
                sets = [shingles[i:j].tobytes() for i, j in zip(begin[:-1], begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some + first)), pa.array(content[some].view(np.int64)), pa.array(sets, pa.binary())],
                    ["node", "content", "shingles"])

    return docs.select(key, text).mapInArrow(cut, "node long, content long, shingles binary")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                  similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every row: (key, class_id, n_links).

    ``key`` is an integer. A class holds all texts connected by links and is
    named by its smallest key; ``n_links`` counts the other rows that are linked
    to a row, copies included. Letter case and punctuation don't matter. A text
    of fewer words than a shingle is one shingle. Texts that are null or have no
    words, and rows with a null key, have no links and are classes of their own.
    Rows that repeat a key are copies if their texts are equal.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = max(1, min(SKETCH // 2, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))) if similarity < 1 else 1
    every = materialise(_sketch_table(docs, key, text, words), "text-sketches")
    keyed = every.filter("size > 0 and key is not null")
    # Texts of the same words are one node, named by their smallest key.
    nodes = keyed.groupBy("content").agg(F.min(F.struct("size", "tokens")).alias("first"),
                                         F.count(F.lit(1)).alias("copies"), F.min("key").alias("node"))
    nodes = materialise(nodes.select("content", "node", "copies", "first.*"), "text-nodes")
    sets = nodes.select("node", "tokens")
    met = buckets(sets, runs, BUCKET, DEPTH).join(sets, "node")
    likely = components(met.groupBy("bucket").applyInArrow(_likely_links(similarity), "a long, b long"), "likely-clusters")
    members = nodes.select("content", "node", "copies", "size").join(likely, "node")
    # Compare inside clusters, block against block.
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.greatest("size", F.lit(SMALL))) / BLOCK).alias("parts"))
    members = materialise(members.join(parts, "component"), "cluster-members")
    sets = _shingle_table(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key", "text", words, members) \
        .join(members, ["node", "content"]).dropDuplicates(["node", "content"])
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    sets = sets.withColumn("own", own)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high"),
        F.when(F.col("own") <= other, 0).otherwise(1).alias("side")))
    blocks = sets.select("node", "copies", "component", "shingles", F.inline(pairs))
    exact = materialise(blocks.groupBy("component", "low", "high").applyInArrow(
        _exact_links(similarity), "a long, b long, n long"), "exact-links")
    classes = components(exact.filter("b is not null").select("a", "b"), "text-classes")
    links = exact.filter("b is null").groupBy("a").agg(F.sum("n").alias("others"))
    found = nodes.select("content", "node", "copies").join(classes, "node", "left") \
        .join(links, F.col("node") == F.col("a"), "left") \
        .select(F.col("content").alias("c"), F.coalesce("component", "node").alias("class"),
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    rows = every.select("key", F.when((F.col("size") > 0) & F.col("key").isNotNull(), F.col("content")).alias("content"))
    return rows.join(found, F.col("content") == F.col("c"), "left").select(
        F.col("key").alias(key), F.coalesce("class", "key").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows whose text is the first of its class, by key; texts without links all stay.

    Of rows that repeat both key and text, one stays.
    """
    later = materialise(similar_texts(docs, key, text).filter(F.col(key) != F.col("class_id"))
                        .select(F.col(key).alias("k")).distinct(), "near-copies")
    version = free_name(docs, "_version")
    firsts = docs.join(later, docs[key] == later["k"], "left_anti").withColumn(version, F.xxhash64(text))
    return firsts.dropDuplicates([key, version]).drop(version)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar texts and number of links of all documents."""
    return similar_texts(table(spark, folder, "documents"))
