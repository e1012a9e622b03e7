"""Running aggregates over the poll streams, exact for polls however late.

Every job adds its accepted polls to a log of its own and recomputes only the
stretches of time whose results a micro-batch can change. A poll that arrives
days late opens its stretch again, so results don't depend on arrival order,
batch boundaries or restarts, and the work of a batch doesn't grow with the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators import decode
from plantpulse.operators.alarms import alarm_counts_by_hour
from plantpulse.operators.environment import latest_per_hour
from plantpulse.operators.windows import sliding_windows
from plantpulse.sources.tables import stream_table
from plantpulse.streaming.live import LiveTable, Span, Store, columns, spans_in, start_batches, widened, within

READINGS = columns(
    "poll_id long, machine_id string, reading_time timestamp, fetched_at timestamp, current double, "
    "current_alert double, location string, name string, state string, type string")
ENVIRONMENT = columns(
    "poll_id long, fetched_at timestamp, readtime timestamp, humidity double, pressure double, temperature double")
COMPACT_EVERY = 20  # batches


def readings_log(result: LiveTable, time: str = "reading_time") -> LiveTable:
    """The accepted machine polls of the job that fills ``result``; every job has its own."""
    return Store.at(result.store).table("readings", READINGS, time)


def environment_log(result: LiveTable) -> LiveTable:
    """The accepted sensor polls of the job that fills ``result``."""
    return Store.at(result.store).table("environment", ENVIRONMENT, "readtime")


def spread(polls: DataFrame) -> DataFrame:
    """A batch's polls dealt out by id: the task that reads a large file would otherwise decode and keep all its rows."""
    return polls.repartition("poll_id")


def land(rows: DataFrame, log: LiveTable, writer: str, batch: int) -> list[Span]:
    """Add a batch's accepted polls to a log; the stretches of time that they cover."""
    rows.persist()
    try:
        spans = spans_in(rows, log.time)
        if spans:
            log.append(rows, writer, batch)
        return spans
    finally:
        rows.unpersist()


def land_readings(polls: DataFrame, log: LiveTable, writer: str, batch: int) -> list[Span]:
    return land(decode.accepted_readings(spread(polls), READINGS.names), log, writer, batch)


def land_environment(polls: DataFrame, log: LiveTable, writer: str, batch: int) -> list[Span]:
    return land(decode.accepted_env(spread(polls)), log, writer, batch)


def once_each(log: LiveTable, spark: SparkSession, spans: list[Span]) -> DataFrame:
    """Logged polls of some stretches of time, redelivered copies once."""
    return log.read(spark, spans).dropDuplicates(["poll_id"])


def whole(spans: list[Span], seconds: int) -> list[Span]:
    """The spans extended to whole minutes or hours."""
    return widened([(low // seconds * seconds, high // seconds * seconds + seconds - 1) for low, high in spans], 0, 0)


def tidy(batch: int, every: int, spark: SparkSession, *tables: LiveTable) -> None:
    """Compact a job's tables after every so many batches, so that stored files don't pile up; 0: never."""
    if every and batch % every == every - 1:
        for table in tables:
            table.compact(spark)


def _start(spark: SparkSession, source: str, feed: str, compute: Callable, table: LiveTable, affected: Callable[[list[Span]], list[Span]],
           needed: Callable[[list[Span]], list[Span]], checkpoint: str, available_now: bool, trigger: str,
           max_files_per_trigger: int | None) -> StreamingQuery:
    """Keep ``table`` equal to ``compute`` over all polls.

    ``affected`` gives the times of results that polls of some spans can change,
    ``needed`` those of the polls that these results are made of.
    """
    log, add = (readings_log(table), land_readings) if feed == "machine_polls" else (environment_log(table), land_environment)

    def handle(batch: DataFrame, writer: str, number: int) -> None:
        spans = affected(add(batch, log, writer, number))
        if spans:
            result = compute(once_each(log, batch.sparkSession, needed(spans)))
            table.append(result.where(within(table.time, spans)), writer, number)
            tidy(number, COMPACT_EVERY, batch.sparkSession, log, table)

    stream = stream_table(spark, source, feed, max_files_per_trigger)
    return start_batches(stream, handle, table.name, checkpoint, available_now, trigger)


def sliding_average_table(out: str | Store) -> LiveTable:
    return Store.at(out).table(
        "sliding_average", "machine_id string, window_start timestamp, window_end timestamp, n long, avg_current double",
        "window_start", ("machine_id", "window_start"))


def start_sliding_average(spark: SparkSession, source: str, out: str | Store, checkpoint: str, available_now: bool = False,
                          trigger: str = "1 second", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-machine mean current over one-minute windows that slide every second, by reading time."""
    return _start(spark, source, "machine_polls", sliding_windows, sliding_average_table(out), lambda s: widened(s, 59, 0),
                  lambda s: widened(s, 0, 59), checkpoint, available_now, trigger, max_files_per_trigger)


def alarm_counts_table(out: str | Store) -> LiveTable:
    return Store.at(out).table(
        "alarm_counts", "machine_id string, hour timestamp, n_alarms long, max_excess double, last_alarm timestamp",
        "hour", ("machine_id", "hour"))


def _hours(spans: list[Span]) -> list[Span]:
    return whole(spans, 3600)


def start_alarm_counts(spark: SparkSession, source: str, out: str | Store, checkpoint: str, available_now: bool = False,
                       trigger: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running alarm counts per machine and UTC hour."""
    return _start(spark, source, "machine_polls", alarm_counts_by_hour, alarm_counts_table(out), _hours, _hours,
                  checkpoint, available_now, trigger, max_files_per_trigger)


def env_latest_table(out: str | Store) -> LiveTable:
    return Store.at(out).table(
        "environment_latest", "hour timestamp, readtime timestamp, pressure double, temperature double, humidity double",
        "hour", ("hour",))


def start_env_latest(spark: SparkSession, source: str, out: str | Store, checkpoint: str, available_now: bool = False,
                     trigger: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest sensor reading per UTC hour for a live dashboard."""
    return _start(spark, source, "env_polls", latest_per_hour, env_latest_table(out), _hours, _hours,
                  checkpoint, available_now, trigger, max_files_per_trigger)
