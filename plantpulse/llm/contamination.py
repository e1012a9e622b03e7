"""Find passages of benchmark items in documents: a prefix-filtered set join.

An item is cut into windows of ten consecutive words. A document that holds a
window holds each of its shingles, so it is enough to join on one of them, the
rarest in the corpus. Length and position of that shingle rule out most
remaining pairs; the words themselves decide.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpulse.llm import textscan
from plantpulse.llm.common import hash_filter, materialise, same, table
from plantpulse.session import ship_package

WINDOW = 10
SHINGLE = 3


def _shingles(found: textscan.Words, sizes: tuple[int, ...] = (SHINGLE, 1)) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingles for joining: three words, and single words for items shorter than that."""
    for n in sizes:
        first, hashes = textscan.ngrams(found, n)
        yield n, first, hashes


def _string_array(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).cast(pa.string())


def _joined(found: textscan.Words, first: int, last: int) -> bytes:
    """Words first..last-1 in lower case, separated by single spaces."""
    return b" ".join(textscan.LOWER[found.data[a:b]].tobytes()
                     for a, b in zip(found.start[first:last], found.end[first:last], strict=True))


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Windows of every item and the shingles in them: key, words, size, shingle, place (of the shingle)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, column in textscan.chunks(batch.column(1)):
                found = textscan.words(column)
                begin = np.searchsorted(found.text, np.arange(found.n_texts + 1))
                width = {n: dict(zip(first.tolist(), hashes.view(np.int64).tolist(), strict=True))
                         for n, first, hashes in _shingles(found)}
                rows = []
                for i in range(found.n_texts):
                    size = min(window, int(begin[i + 1] - begin[i]))
                    for at in range(begin[i], begin[i + 1] - size + 1) if size else []:
                        words = _joined(found, at, at + size)
                        n = SHINGLE if size >= SHINGLE else 1
                        rows += [(first_row + i, words, size, width[n][at + j], j) for j in range(size - n + 1)]
                    if len(rows) > 100_000 or i == found.n_texts - 1 and rows:
                        row, words, sizes, shingles, places = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(row)), _string_array(list(words)), pa.array(sizes, pa.int32()),
                             pa.array(shingles, pa.int64()), pa.array(places, pa.int32())],
                            ["item", "words", "size", "shingle", "place"])
                        rows = []

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(cut, f"item {kind}, words string, size int, shingle long, place int")


def shingle_counts(docs: DataFrame, text: str, mask: np.ndarray, sizes: tuple[int, ...]) -> DataFrame:
    """How often the shingles that pass the filter occur in all documents: shingle, n."""
    mask = docs.sparkSession.sparkContext.broadcast(mask)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, column in textscan.chunks(batch.column(0)):
                found = textscan.words(column)
                passed = np.concatenate([h[textscan.passes(mask.value, h)] for _, _, h in _shingles(found, sizes)])
                shingles, n = np.unique(passed, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, key: str, text: str, mask: np.ndarray, window: int, sizes: tuple[int, ...]) -> DataFrame:
    """Number of words of every document (shingle null), and the surroundings of each shingle that passes the filter."""
    mask = docs.sparkSession.sparkContext.broadcast(mask)
    names = ["key", "version", "n_words", "shingle", "at", "before", "after"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, column in textscan.chunks(batch.column(2)):
                found = textscan.words(column)
                counts = found.counts()
                begin = np.cumsum(counts) - counts
                rows = np.arange(found.n_texts) + first_row
                none = pa.nulls(found.n_texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(counts),
                     pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64()), none, none], names)
                for n, first, hashes in _shingles(found, sizes):
                    passed = np.flatnonzero(textscan.passes(mask.value, hashes))
                    for some in np.array_split(passed, len(passed) // 20_000 + 1):
                        at, text_of = first[some], found.text[first[some]]
                        low = np.maximum(begin[text_of], at - (window - n))
                        high = np.minimum(begin[text_of] + counts[text_of], at + window)
                        rows = pa.array(text_of + first_row)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(rows), batch.column(1).take(rows), pa.nulls(len(some), pa.int64()),
                             pa.array(hashes[some].view(np.int64)), pa.array(at - begin[text_of]),
                             _string_array([_joined(found, a, b) for a, b in zip(low, at, strict=True)]),
                             _string_array([_joined(found, a, b) for a, b in zip(at, high, strict=True)])], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.xxhash64(text), text).mapInArrow(
        scan, f"key {kind}, version long, n_words long, shingle long, at long, before string, after string")


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of every document that lie in passages of benchmark items.

    Returns (key, n_words, n_hit, items): ``n_hit`` words lie in a window that
    occurs in an item, ``items`` lists the keys of those items. Texts that are
    null or have no words hold nothing and match nothing. One row for every
    document row; rows that repeat get equal results. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    windows = materialise(item_windows(items, item_key, item_text, window), "benchmark-windows")
    sizes = (SHINGLE,) if windows.filter(F.col("size") < SHINGLE).isEmpty() else (SHINGLE, 1)
    counts = shingle_counts(docs, text, hash_filter(windows, "shingle"), sizes)
    rarest = Window.partitionBy("words").orderBy(F.coalesce("n", F.lit(0)), "place")
    shingles = windows.select("words", "size", "shingle", "place").distinct().join(counts, "shingle", "left")
    prefix = materialise(shingles.withColumn("r", F.row_number().over(rarest)).filter("r = 1").drop("r", "n"), "window-prefixes")
    found = materialise(_candidates(docs, key, text, hash_filter(prefix, "shingle"), window, sizes), "shingle-candidates")
    # Length and position: as many words must precede and follow the shingle as in the window.
    near = found.filter("shingle is not null").join(prefix, "shingle").filter("at >= place")
    cut = functools.partial(F.call_function, "substring_index")
    passage = F.concat_ws(" ", F.when(F.col("place") > 0, cut(F.col("before"), F.lit(" "), -F.col("place"))),
                          cut(F.col("after"), F.lit(" "), F.col("size") - F.col("place")))
    hits = near.filter(passage == F.col("words")).select(
        "key", "version", (F.col("at") - F.col("place")).alias("start"), "size", "words").distinct()
    hits = materialise(hits, "window-hits")
    items_of = windows.select("words", "item").distinct()
    doc_items = hits.select("key", "version", "words").distinct().join(items_of, "words") \
        .groupBy("key", "version").agg(F.collect_set("item").alias("items"))
    # Each window adds the words that no earlier window of the document has covered.
    reach = Window.partitionBy("key", "version").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("key", "version", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    spans = spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(reach), F.lit(0))))
    words_hit = spans.groupBy("key", "version").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit"))
    on = {"key": "key", "version": "version"}
    both = words_hit.join(doc_items, same(words_hit, doc_items, on)) \
        .select(words_hit["key"].alias("k"), words_hit["version"].alias("v"), "n_hit", "items")
    every = found.filter("shingle is null").select("key", "version", "n_words")
    none = F.array().cast(both.schema["items"].dataType)
    return every.join(both, same(every, both, {"key": "k", "version": "v"}), "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows whose text holds no passage of a benchmark item; rows that share a contaminated row's key go with it."""
    found = find_contamination(docs.select(key, text), items, key, text).filter("n_hit > 0")
    found = materialise(found.select(F.col(key).alias("k")).distinct(), "contaminated")
    return docs.join(found, docs[key].eqNullSafe(found["k"]), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents: hit words, and digest of the items found."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
