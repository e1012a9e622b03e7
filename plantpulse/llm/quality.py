"""Judge documents by their text and by the company they keep.

A linear classifier reads the evidence in each text. Hierarchical empirical
Bayes adds what is known of its host and path: every host's mean is shrunk
towards the mean of all, every path's towards its host's, the more so the
fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import textscan
from plantpulse.llm.common import free_name, materialise, table
from plantpulse.session import ship_package

SAMPLE = 8000  # most labelled documents that the classifier is fitted on
WORD_BITS = 20
SHAPES = 10
_UPPER, _SPACE, _DIGIT, _COMMA = (np.isin(np.arange(256), list(c)) for c in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \n", b"0123456789", b",."))


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: (first row, text number and bucket of every different word, shape of each text)."""
    for first, texts in textscan.chunks(column):
        found = textscan.words(texts)
        data, offsets = found.data, found.offsets
        size = np.diff(offsets)
        filled = size > 0

        def share(codes: np.ndarray, data=data, offsets=offsets, size=size, filled=filled) -> np.ndarray:
            """Share of each text's bytes that are among the given ones."""
            out = np.zeros(len(size))
            if len(data):
                out[filled] = np.add.reduceat(codes[data], offsets[:-1][filled], dtype=np.int64) / size[filled]
            return out

        count = np.maximum(found.counts(), 1)
        length = np.bincount(found.text, found.end - found.start, found.n_texts)
        pairs = np.unique(found.text.astype(np.int64) << WORD_BITS | (found.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        text, word = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
        upper, space, digit, comma = (share(c) for c in (_UPPER, _SPACE, _DIGIT, _COMMA))
        other = np.where(filled, np.maximum(0, 1 - space - comma - share(textscan.IS_WORD)), 1)
        shape = np.stack([np.ones(found.n_texts), np.sqrt(upper), np.sqrt(other), np.sqrt(digit), np.sqrt(comma), space * 4,
                          length / count / 10, np.bincount(text, minlength=found.n_texts) / count,
                          np.log1p(count) / 10, (upper > 0.3) + (other > 0.05)], axis=1)
        yield first, text, word, shape


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on a text's different words (hashed), its shape and its worst word.

    One insult spoils a long text, so besides the sum over all words the word
    that speaks most against a text counts on its own.
    """

    words: np.ndarray
    cues: np.ndarray
    shape: np.ndarray

    def log_odds(self, column: pa.Array) -> np.ndarray:
        """Log odds that each text is good; a text without words gets those of its shape."""
        out = np.zeros(len(column))
        for first, text, word, shape in features(column):
            scale = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=len(shape)), 1))
            shape = np.column_stack((shape, _worst(text, self.cues[word], len(shape))))
            out[first:first + len(shape)] = np.bincount(text, self.words[word], len(shape)) * scale + shape @ self.shape
        return out


def _worst(text: np.ndarray, cue: np.ndarray, n: int) -> np.ndarray:
    """Strongest cue of each text; cues of no weight count as 0."""
    out = np.zeros(n)
    np.maximum.at(out, text[cue > 0], cue[cue > 0])
    return out


def fit(words: Sequence[np.ndarray], shape: np.ndarray, good: Sequence[bool], steps: int = 250, rate: float = 0.1,
        penalty: float = 1e-5, shrink: float = 4.0) -> Classifier:
    """Fit by Adam on the features of all texts at once. With one class or no texts, the classifier knows only that share.

    A word's cue is the log odds that a text with it is bad, drawn to the
    overall share by as much as ``shrink`` texts. In fitting, a text's own label
    is left out of its cues.
    """
    y, size = np.asarray(good, float), 1 << WORD_BITS
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return Classifier(np.zeros(size), np.zeros(size), np.eye(SHAPES + 1)[0] * np.log(share / (1 - share)))
    row, word = np.repeat(np.arange(len(y)), [len(w) for w in words]), np.concatenate(words)
    bad, seen = np.bincount(word, 1 - y[row], size), np.bincount(word, minlength=size)
    odds = lambda b, n: np.log((b + shrink * (1 - y.mean())) / (n - b + shrink * y.mean()))
    worst = [np.max(odds(bad[w] - (1 - own), seen[w] - 1), initial=0) for w, own in zip(words, y, strict=True)]
    shape = np.column_stack((shape, worst))
    scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(y)), 1))
    known, place = np.flatnonzero(seen), np.zeros(size, np.int64)
    place[known] = np.arange(len(known))
    word = place[word]
    weights, n = np.zeros(len(known) + SHAPES + 1), len(known)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[word], len(y)) * scale + shape @ weights[n:]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        slope = np.concatenate((np.bincount(word, (error * scale)[row], n), shape.T @ error)) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    of_words = np.zeros(size)
    of_words[known] = weights[:n]
    return Classifier(of_words, odds(bad, seen), weights[n:])


def fit_on_labels(docs: DataFrame, labels: DataFrame, good: Column, key: str = "doc_id", text: str = "text",
                  sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their key.

    ``good`` is a condition on the label table; labels for which it is null are
    left out. Only the texts' features leave the executors: four bytes for every
    different word of a text.
    """
    ship_package(docs.sparkSession)
    chosen = labels.select(F.col(key).alias("k"), good.alias("good")).filter("good is not null") \
        .orderBy(F.xxhash64("k"), "k").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, word, shape in features(batch.column(2)):
                words = np.split(word.astype(np.int32), np.searchsorted(text, np.arange(1, len(shape))))
                part = batch.slice(first, len(shape))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(words, pa.list_(pa.int32())), pa.array(list(shape))],
                                                 ["k", "good", "words", "shape"])

    kind = labels.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(chosen, "k").select("k", "good", "text") \
        .mapInArrow(describe, f"k {kind}, good boolean, words array<int>, shape array<double>").toArrow()
    rows = rows.sort_by([("k", "ascending"), ("good", "ascending")])
    shapes = rows["shape"].combine_chunks().flatten().to_numpy().reshape(-1, SHAPES)
    return fit([w.values.to_numpy() for w in rows["words"]], shapes, rows["good"].to_numpy(zero_copy_only=False).astype(bool))


def evidence(docs: DataFrame, classifier: Classifier, text: str, name: str) -> DataFrame:
    """Add the classifier's log odds for every row."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(classifier)  # two numbers per hash bucket: 16 MB

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.log_odds(texts))

    return docs.withColumn(name, score(text))


@dataclass(frozen=True)
class Prior:
    """Share of good documents among all, and how many documents it counts for at a host, and a host's mean at a path."""

    mean: float
    host_pull: float
    path_pull: float

    def posterior(self, record: Column, p: Column) -> Column:
        """Share of good documents expected at a row's path, from all documents of its host and path but itself.

        ``record`` is that of :func:`site_records`, ``p`` the row's own probability.
        """
        host = (record["host_good"] - p + self.host_pull * self.mean) / (record["host_n"] - 1 + self.host_pull)
        return (record["path_good"] - p + self.path_pull * host) / (record["path_n"] - 1 + self.path_pull)


def site_records(scores: DataFrame) -> tuple[DataFrame, Prior]:
    """Rows (host, path, record) from rows (host, path, p): how many documents there are, and their summed probabilities.

    The spread between hosts beyond what chance explains sets how strongly they
    are drawn to the mean of all (method of moments); likewise paths to their
    host. A null host or path counts as one of its own.
    """
    paths = materialise(scores.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("path_n"), F.sum("p").alias("path_good")), "path-scores")
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")) \
        .withColumnRenamed("host", "h")
    total = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    mean = (total[0] or 0.0) / total[1] if total[1] else 0.5
    host_pull = _strength(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good"), F.lit(mean).alias("mean")))
    both = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    host_mean = (F.col("host_good") + host_pull * mean) / (F.col("host_n") + host_pull)
    path_pull = _strength(both.select(F.col("path_n").alias("n"), F.col("path_good").alias("good"), host_mean.alias("mean")))
    record = F.struct("host_n", "host_good", "path_n", "path_good").alias("record")
    return materialise(both.select("host", "path", record), "site-records"), Prior(mean, host_pull, path_pull)


def _strength(groups: DataFrame) -> float:
    """Documents that the mean above a group counts for: variance inside groups over variance between them."""
    m = F.col("mean")
    within, between, n, k = groups.agg(
        F.avg(m * (1 - m)), F.sum(F.col("n") * (F.col("good") / F.col("n") - m) ** 2), F.sum("n"), F.count(F.lit(1))).first()
    if not n:
        return 1.0
    spread = max((between - k * within) / n, 1e-6)
    return float(min(max(within / spread, 1.0), 1e4))


def judge(docs: DataFrame, classifier: Classifier, host: Column, path: Column, text: str = "text",
          least: float = 0.5) -> DataFrame:
    """Add to every row: evidence (log odds of its text), posterior (of its path), quality and keep.

    ``posterior`` comes from the other documents of the path and host; a
    document alone there has that of all documents. ``quality`` is the
    probability that the text is good, given both; rows below ``least`` are not
    worth keeping. Null texts count as empty, and a text without words is never
    kept. Input columns named like the new ones are replaced.
    """
    added = ["evidence", "posterior", "quality", "keep"]
    docs = docs.drop(*added)
    h, p, record = (free_name(docs, x) for x in ("_host", "_path", "_record"))
    scored = evidence(docs.withColumns({h: host, p: path}), classifier, text, "evidence")
    share = 1 / (1 + F.exp(-F.col("evidence")))
    records, prior = site_records(scored.select(F.col(h).alias("host"), F.col(p).alias("path"), share.alias("p")))
    records = records.withColumnRenamed("record", record)
    joined = scored.join(records, scored[h].eqNullSafe(records["host"]) & scored[p].eqNullSafe(records["path"]), "left") \
        .withColumn("posterior", prior.posterior(F.col(record), share))
    odds = lambda x: F.log(F.greatest(x, F.lit(1e-6)) / F.greatest(1 - x, F.lit(1e-6)))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + odds(F.col("posterior")) - odds(F.lit(prior.mean)))))
    keep = (F.col("quality") >= least) & F.coalesce(F.col(text).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    return joined.withColumn("quality", quality).withColumn("keep", keep).select(*docs.columns, *added)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge documents by labels of quality and toxicity; source and language stand for host and path."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return judge(docs, fit_on_labels(docs, labels, good), F.col("source"), F.col("lang"))


def worth_keeping(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows that the classifier doesn't reject, unchanged."""
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source", "lang"), labels)
    return judged.filter("keep").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, and whether to keep them."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "source", "lang", "evidence", "posterior", "quality", "keep")
