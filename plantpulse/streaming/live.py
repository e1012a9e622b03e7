"""Tables that streams write while others read and compact them.

Data files never change once they are written. A small file in ``_live`` lists
the folders that make up the table, by UTC hour of the rows' time, and the last
batch of every writer. A change writes the next such file in one step: readers
see all of a batch or nothing, a batch that a restarted stream repeats is
recognised, and compaction swaps many folders for one while both go on.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions.timeparse import floor_div
from plantpulse.operators.keyed import latest_per_key

HOUR_SECONDS = 3600
HOUR, WRITTEN = "_hour", "_written"
LISTS_KEPT = 20  # for readers that have just looked up the newest one

# Text formats would cut times to milliseconds without it; binary ones ignore it.
FULL_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampType(),
          "int": T.IntegerType(), "date": T.DateType()}

# Folders and lists that this process has written, and when they went out of use. Nothing else is ever removed.
_made: dict[str, float | None] = {}


def columns(text: str) -> T.StructType:
    """Schema of a table from "name type, name type"."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in text.split(", "))])


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    target, files = hadoop_path(spark, path)
    return [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []


def publish_folder(rows: DataFrame, folder: str, name: str, *partitions: str) -> bool:
    """Write rows as the Parquet folder ``folder/name``, which appears in one step; False if there is one already.

    Until then the files lie in a hidden folder, which readers and streams pass over.
    """
    spark = rows.sparkSession
    final, files = hadoop_path(spark, f"{folder}/{name}")
    if files.exists(final):
        return False
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partitions).parquet(draft)
    if not files.rename(hadoop_path(spark, draft)[0], final):
        raise OSError(f"{folder}/{name} could not be published")
    return True


def hour_of(time: Column) -> Column:
    """Number of the UTC hour since 1970."""
    return floor_div(F.unix_micros(time), HOUR_SECONDS * 1_000_000)


Span = tuple[int, int]  # first and last second, since 1970


def spans_in(rows: DataFrame, time: str) -> list[Span]:
    """The stretches of time that a batch covers, one at most for every hour."""
    second = floor_div(F.unix_micros(time), 1_000_000)
    found = rows.groupBy(hour_of(F.col(time)).alias("h")).agg(F.min(second), F.max(second)).orderBy("h").collect()
    return [(low, high) for _, low, high in found]


def widened(spans: Iterable[Span], before: int, after: int) -> list[Span]:
    """The spans with so many more seconds on either side; those that meet become one."""
    out: list[Span] = []
    for low, high in sorted((low - before, high + after) for low, high in spans):
        if out and low <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def within(time: str, spans: Iterable[Span]) -> Column:
    """Whether a time lies in one of the spans; scans can skip files by it."""
    found = F.lit(False)
    for low, high in spans:
        found = found | ((F.col(time) >= F.timestamp_seconds(F.lit(low))) & (F.col(time) < F.timestamp_seconds(F.lit(high + 1))))
    return found


@dataclass(frozen=True)
class Store:
    """Where jobs keep their tables: any file format of Spark, with options for its reader and writer.

    Folders that a job has replaced stay for ``keep_seconds``, for queries that still read them.
    """

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    keep_seconds: float = 600

    @classmethod
    def at(cls, place: str | Store) -> Store:
        return place if isinstance(place, Store) else cls(place)

    def table(self, name: str, schema: str | T.StructType, time: str, key: tuple[str, ...] = (),
              order: tuple[str, ...] = (WRITTEN,)) -> LiveTable:
        kind = columns(schema) if isinstance(schema, str) else schema
        return LiveTable(replace(self, path=f"{self.path}/{name}"), kind, time, key, order)


@dataclass(frozen=True)
class Listing:
    """What a table consists of: (hour, folder) pairs, and the last batch of each writer."""

    number: int = 0
    done: dict[str, int] = field(default_factory=dict)
    parts: tuple[tuple[int, str], ...] = ()


@dataclass(frozen=True)
class LiveTable:
    """A table of rows placed by the UTC hour of ``time``.

    With a ``key``, the row greatest in ``order`` stands for all rows of its key;
    by default that is the one written last. A key's rows must share their hour.
    """

    store: Store
    schema: T.StructType
    time: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = (WRITTEN,)

    @property
    def name(self) -> str:
        return self.store.path.rsplit("/", 1)[-1]

    def listing(self, spark: SparkSession) -> Listing:
        """The newest list of the table's folders."""
        newest = max((n for n in names_in(spark, f"{self.store.path}/_live") if n.isdigit()), default=None)
        if newest is None:
            return Listing()
        path, files = hadoop_path(spark, f"{self.store.path}/_live/{newest}")
        stream = files.open(path)
        try:
            found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Listing(int(newest), found["done"], tuple((h, p) for h, p in found["parts"]))

    def append(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Add a batch; one that this writer has added before is left as it is."""
        self._change(rows, writer, batch, lambda parts, new: [*parts, *new])

    def replace_hours(self, rows: DataFrame, hours: Iterable[int], writer: str, batch: int) -> None:
        """Make ``rows`` the whole content of the given hours."""
        gone = set(hours)
        self._change(rows, writer, batch, lambda parts, new: [*(p for p in parts if p[0] not in gone), *new])

    def _change(self, rows: DataFrame, writer: str, batch: int, merge: Callable[[Iterable, Iterable], Iterable]) -> None:
        spark = rows.sparkSession
        before = self.listing(spark)
        if batch <= before.done.get(writer, -1):
            return
        new = self._write(rows.withColumn(WRITTEN, F.lit(before.number + 1).cast("long")))
        self._publish(spark, lambda now: None if batch <= now.done.get(writer, -1) else Listing(
            now.number + 1, {**now.done, writer: batch}, tuple(merge(now.parts, new))))

    def _write(self, rows: DataFrame) -> list[tuple[int, str]]:
        """Write rows to a new folder, by hour: (hour, folder) pairs.

        Rows are gathered by hour first, or each task would open a file for every
        hour; adaptive execution splits an hour too large for one task. They are
        ordered by time, so that scans of a few seconds skip the rest of a file.
        """
        spark, folder = rows.sparkSession, f"rows-{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names, WRITTEN, hour_of(F.col(self.time)).alias(HOUR)) \
            .hint("rebalance", F.col(HOUR)).sortWithinPartitions(HOUR, self.time)
        placed.write.partitionBy(HOUR).format(self.store.format).options(**{**FULL_TIMES, **self.store.options}) \
            .save(f"{self.store.path}/{folder}")
        hours = [int(n.split("=")[1]) for n in names_in(spark, f"{self.store.path}/{folder}") if n.startswith(f"{HOUR}=")]
        parts = [(hour, f"{folder}/{HOUR}={hour}") for hour in sorted(hours)]
        _made.update({f"{self.store.path}/{part}": None for _, part in parts})
        return parts

    def _publish(self, spark: SparkSession, change: Callable[[Listing], Listing | None]) -> None:
        """Write the next list in one step; if another process was faster, apply the change to its list."""
        jvm, root = spark.sparkContext._jvm, f"{self.store.path}/_live"
        while True:
            before = self.listing(spark)
            after = change(before)
            if after is None:
                return
            draft, files = hadoop_path(spark, f"{root}/.{uuid.uuid4().hex}")
            stream = files.create(draft, False)
            stream.write(bytearray(json.dumps({"done": after.done, "parts": after.parts}).encode()))
            stream.close()
            final = f"{root}/{after.number:020d}"
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            try:
                context.rename(draft, hadoop_path(spark, final)[0], options)
            except Py4JJavaError as error:
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                files.delete(draft, False)
                continue
            _made[final] = None
            self._tidy(spark, before, after)
            return

    def _tidy(self, spark: SparkSession, before: Listing, after: Listing) -> None:
        """Remove what this process has written and no list of late refers to."""
        now, root = time.monotonic(), self.store.path
        unused = [part for _, part in {*before.parts} - {*after.parts}] + [f"_live/{after.number - LISTS_KEPT:020d}"]
        for path in (f"{root}/{part}" for part in unused):
            if path in _made:
                _made[path] = now
        for path in [p for p, since in _made.items() if p.startswith(f"{root}/") and since and now - since >= self.store.keep_seconds]:
            target, files = hadoop_path(spark, path)
            files.delete(target, True)
            del _made[path]

    def _load(self, spark: SparkSession, parts: Iterable[tuple[int, str]]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(WRITTEN, T.LongType())])
        paths = [f"{self.store.path}/{part}" for _, part in parts]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).format(self.store.format).options(**{**FULL_TIMES, **self.store.options}).load(paths)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        return latest_per_key(rows, list(self.key), list(self.order), [c for c in rows.columns if c not in self.key])

    def read(self, spark: SparkSession, spans: Iterable[Span] | None = None) -> DataFrame:
        """The table's rows, or only those in some spans of time; one row for every key."""
        parts = self.listing(spark).parts
        if spans is None:
            return self._resolved(self._load(spark, parts)).select(*self.schema.names)
        spans = list(spans)
        hours = {h for low, high in spans for h in range(low // HOUR_SECONDS, high // HOUR_SECONDS + 1)}
        rows = self._load(spark, (p for p in parts if p[0] in hours)).where(within(self.time, spans))
        return self._resolved(rows).select(*self.schema.names)

    def compact(self, spark: SparkSession, most: int = 1) -> None:
        """Put the rows of every hour with over ``most`` folders into one, resolved by key and ordered by time.

        Batches may be added and the table read meanwhile. An hour whose folders
        were replaced in the meantime keeps its new content.
        """
        parts = self.listing(spark).parts
        count: dict[int, int] = {}
        for hour, _ in parts:
            count[hour] = count.get(hour, 0) + 1
        old = {p for p in parts if count[p[0]] > most}
        if not old:
            return
        new = self._write(self._resolved(self._load(spark, sorted(old))))

        def swap(now: Listing) -> Listing:
            lost = {hour for hour, _ in old - {*now.parts}}
            kept = [p for p in now.parts if p not in old or p[0] in lost]
            return Listing(now.number + 1, now.done, (*kept, *(p for p in new if p[0] not in lost)))

        self._publish(spark, swap)


Handler = Callable[[DataFrame, str, int], None]


def start_batches(stream: DataFrame, handle: Handler, name: str, checkpoint: str, available_now: bool, trigger: str) -> StreamingQuery:
    """Start a stream that hands on its micro-batches with the stream's own id and the batch's number.

    A batch is computed anew for every action on it: handlers persist what they use twice.
    """
    def identified(batch: DataFrame, number: int) -> None:
        handle(batch, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint, number)

    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(identified)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
