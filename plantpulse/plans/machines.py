"""Batch jobs over the machine feed: decoding, alarms and machine summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import alarms, decode, keyed, usage
from plantpulse.operators.joins import settled
from plantpulse.sources.tables import read_table


def machine_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "machine_polls")


def readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted readings of ``folder``'s machine polls, one per poll id."""
    return decode.accepted_readings(machine_polls(spark, folder), columns)


def decode_machine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings tagged with the machine id from the URL."""
    return readings(spark, folder)


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Polls that fail validation, with the first failing check."""
    return decode.machine_rejects(machine_polls(spark, folder))


def reading_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Reading-time text of each good response, parsed and floored to the minute."""
    return decode.reading_minutes(machine_polls(spark, folder))


def alarm_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly above their machine's threshold."""
    cols = ["machine_id", "reading_time", "current", "current_alert"]
    return alarms.alarm_filter(readings(spark, folder, cols))


def machine_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum current per machine over accepted readings."""
    return alarms.machine_average(readings(spark, folder, ["machine_id", "current"]))


def trailing_average(spark: SparkSession, folder: str, window_seconds: float = 60,
                     slide_seconds: float = 1) -> DataFrame:
    """Every reading with its machine's trailing one-minute mean current."""
    cols = ["machine_id", "reading_time", "current"]
    return alarms.trailing_average(settled(readings(spark, folder, cols), "readings"), window_seconds, slide_seconds)


def alarms_with_average(spark: SparkSession, folder: str, window_seconds: float = 60,
                        slide_seconds: float = 1) -> DataFrame:
    """Alarm readings with the machine's trailing-window mean current."""
    cols = ["machine_id", "reading_time", "current", "current_alert", "type"]
    return alarms.alarms_with_average(settled(readings(spark, folder, cols), "readings"), window_seconds, slide_seconds)


def alarm_counts_by_machine_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, alarms and mean current per machine and hour."""
    cols = ["machine_id", "reading_time", "current", "current_alert"]
    return alarms.alarm_counts_by_machine_hour(readings(spark, folder, cols))


def alarm_rate_by_type_location(spark: SparkSession, folder: str) -> DataFrame:
    """Share of working readings above threshold per type and location."""
    cols = ["type", "location", "state", "current", "current_alert"]
    return alarms.alarm_rate_by_type_location(readings(spark, folder, cols))


def alarm_episodes(spark: SparkSession, folder: str, gap_seconds: int = 60) -> DataFrame:
    """Runs of alarms per machine (alarms less than ``gap_seconds`` apart)."""
    cols = ["machine_id", "reading_time", "current", "current_alert"]
    return alarms.alarm_episodes(readings(spark, folder, cols), gap_seconds)


def machine_data(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed machine_data table: latest poll per (machine_id, reading_time)."""
    return keyed.machine_data(machine_polls(spark, folder))


def machine_utilisation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily idle and working shares per machine over distinct readings."""
    return alarms.machine_utilisation_daily(machine_data(spark, folder))


def machine_ampere_hours(spark: SparkSession, folder: str, max_gap_seconds: float = 60) -> DataFrame:
    """Daily charge per machine, each reading weighted by how long it held."""
    data = machine_data(spark, folder).select("machine_id", "reading_time", "current")
    return usage.ampere_hours(settled(data, "machine-data"), max_gap_seconds)


def machine_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of failed polls per machine, with recovery and first cause."""
    polls = decode.classify_machine_polls(machine_polls(spark, folder)).select("machine_id", "fetched_at", "poll_id", "reason")
    return usage.outages(settled(polls.dropDuplicates(["poll_id"]), "polls"))


def latest_machine_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's most recent accepted reading and its reading count."""
    cols = ["machine_id", "reading_time", "fetched_at", "current", "current_alert", "state", "type"]
    values = ["reading_time", "fetched_at", "current", "current_alert", "state", "type"]
    rows = readings(spark, folder, cols)
    latest = F.max_by(F.struct(*values), F.struct("reading_time", "fetched_at", "poll_id")).alias("_w")
    return rows.groupBy("machine_id").agg(latest, F.count("*").alias("n_readings")).select(
        "machine_id", *[F.col(f"_w.{c}").alias(c) for c in values], "n_readings")


# Reference SQL (DuckDB, raw tables as views) stating each job's result.
_READINGS = f"readings AS ({decode.ACCEPTED_READINGS_SQL})"
_TRAILING = """
averaged AS (
  SELECT *, avg(current) OVER w AS avg_current, count(current) OVER w AS n_window
  FROM readings
  WINDOW w AS (PARTITION BY machine_id ORDER BY CAST(floor(epoch_us(reading_time) / 1000000) AS BIGINT)
               RANGE BETWEEN 59 PRECEDING AND CURRENT ROW))"""

DECODE_MACHINE_PAYLOADS_SQL = decode.ACCEPTED_READINGS_SQL
PAYLOAD_REJECTS_SQL = decode.MACHINE_REJECTS_SQL

READING_MINUTES_SQL = r"""
SELECT poll_id, t AS timestamp_text, rt AS reading_time, date_trunc('minute', rt) AS minute
FROM (
  SELECT poll_id, t,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                   AND epoch_us(TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || '+00:00' END AS TIMESTAMPTZ)) <> 0
              THEN TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS rt
  FROM (
    SELECT poll_id, json_extract_string(jb, '$.timestamp') AS t
    FROM (SELECT DISTINCT poll_id, CASE WHEN json_valid(body) THEN body END AS jb
          FROM machine_polls WHERE status = 200) p
    WHERE jb IS NOT NULL AND json_type(jb) = 'OBJECT' AND json_type(jb, '$.timestamp') = 'VARCHAR'
  ) s
) x
"""

ALARM_FILTER_SQL = f"""
WITH {_READINGS}
SELECT poll_id, machine_id, reading_time, current, current_alert, current - current_alert AS excess
FROM readings WHERE current > current_alert
"""

MACHINE_AVERAGE_SQL = f"""
WITH {_READINGS}
SELECT machine_id, count(*) AS n, avg(current) AS avg_current, max(current) AS max_current
FROM readings GROUP BY machine_id
"""

TRAILING_AVERAGE_SQL = f"""
WITH {_READINGS}, {_TRAILING}
SELECT poll_id, machine_id, reading_time, current, avg_current, n_window FROM averaged
"""

ALARMS_WITH_AVERAGE_SQL = f"""
WITH {_READINGS}, {_TRAILING}
SELECT poll_id, machine_id, reading_time, current, current_alert, type, avg_current
FROM averaged WHERE current > current_alert
"""

ALARM_MOVING_AVERAGE_SQL = f"""
WITH {_READINGS}, {_TRAILING}
SELECT machine_id, reading_time, current, current_alert, location, name, state, type, avg_current
FROM averaged WHERE current > current_alert
QUALIFY row_number() OVER (PARTITION BY machine_id, reading_time ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

ALARM_ARRIVAL_AVERAGE_SQL = f"""
WITH {_READINGS},
averaged AS (
  SELECT *, avg(current) OVER (PARTITION BY machine_id ORDER BY CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT)
                               RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS avg_current
  FROM readings)
SELECT machine_id, reading_time, current, current_alert, location, name, state, type, avg_current
FROM averaged WHERE current > current_alert
QUALIFY row_number() OVER (PARTITION BY machine_id, reading_time ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

ALARM_COUNTS_BY_MACHINE_HOUR_SQL = f"""
WITH {_READINGS}
SELECT machine_id, date_trunc('hour', reading_time) AS hour, count(*) AS n_readings,
       count(*) FILTER (WHERE current > current_alert) AS n_alarms, avg(current) AS avg_current
FROM readings GROUP BY ALL
"""

STREAM_ALARM_COUNTS_SQL = f"""
WITH {_READINGS}
SELECT machine_id, date_trunc('hour', reading_time) AS hour, count(*) AS n_alarms,
       max(current - current_alert) AS max_excess, max(reading_time) AS last_alarm
FROM readings WHERE current > current_alert GROUP BY ALL
"""

ALARM_RATE_BY_TYPE_LOCATION_SQL = rf"""
WITH {_READINGS}
SELECT lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type,
       regexp_replace(location, '^\s+|\s+$', '', 'g') AS location,
       count(*) AS n_working, count(*) FILTER (WHERE current > current_alert) AS n_alarms,
       count(*) FILTER (WHERE current > current_alert) / count(*) AS alarm_rate
FROM readings WHERE state = 'working' GROUP BY ALL
"""

MACHINE_DATA_SQL = f"""
WITH {_READINGS}
SELECT machine_id, reading_time, current, current_alert, location, name, state, type
FROM readings
QUALIFY row_number() OVER (PARTITION BY machine_id, reading_time ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

MACHINE_UTILISATION_DAILY_SQL = f"""
WITH md AS ({MACHINE_DATA_SQL})
SELECT machine_id, CAST(reading_time AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE state = 'working') AS n_working,
       count(*) FILTER (WHERE state = 'idle') AS n_idle,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('working', 'idle')) AS n_other,
       count(*) FILTER (WHERE state = 'working') / count(*) AS working_share
FROM md GROUP BY ALL
"""

LATEST_MACHINE_READING_SQL = f"""
WITH {_READINGS}
SELECT machine_id, reading_time, fetched_at, current, current_alert, state, type,
       count(*) OVER (PARTITION BY machine_id) AS n_readings
FROM readings
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY reading_time DESC, fetched_at DESC, poll_id DESC) = 1
"""

STREAM_SLIDING_AVERAGE_SQL = f"""
WITH {_READINGS},
ticks AS (SELECT machine_id, CAST(floor(epoch_us(reading_time) / 1000000) AS BIGINT) AS t, current FROM readings),
starts AS (SELECT DISTINCT machine_id, unnest(range(t - 59, t + 1)) AS s FROM ticks)
SELECT s.machine_id, make_timestamp(s.s * 1000000) AS window_start,
       make_timestamp((s.s + 60) * 1000000) AS window_end, count(*) AS n, avg(current) AS avg_current
FROM starts s JOIN ticks k ON k.machine_id = s.machine_id AND k.t BETWEEN s.s AND s.s + 59
GROUP BY ALL
"""

ALARM_EPISODES_SQL = f"""
WITH {_READINGS},
a AS (SELECT machine_id, reading_time, current, current - current_alert AS excess,
             CASE WHEN epoch_us(reading_time) - epoch_us(lag(reading_time) OVER w) < 60000000 THEN 0 ELSE 1 END AS starts
      FROM readings WHERE current > current_alert
      WINDOW w AS (PARTITION BY machine_id ORDER BY reading_time)),
e AS (SELECT *, sum(starts) OVER (PARTITION BY machine_id ORDER BY reading_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM a)
SELECT machine_id, min(reading_time) AS episode_start, max(reading_time) AS episode_end, count(*) AS n_alarms,
       max(excess) AS peak_excess, avg(current) AS avg_current,
       (epoch_us(max(reading_time)) - epoch_us(min(reading_time))) / 1e6 AS duration_seconds
FROM e GROUP BY machine_id, episode
"""

MACHINE_AMPERE_HOURS_SQL = f"""
WITH md AS ({MACHINE_DATA_SQL}),
n AS (SELECT *, lead(reading_time) OVER (PARTITION BY machine_id ORDER BY reading_time) AS next FROM md),
h AS (SELECT *, CASE WHEN next IS NULL THEN 0 ELSE least(epoch_us(next) - epoch_us(reading_time), 60000000) END / 1e6 AS held FROM n)
SELECT machine_id, CAST(reading_time AS DATE) AS day, count(*) AS n_readings, sum(held) AS covered_seconds,
       sum(current * held) / 3600 AS ampere_hours,
       CASE WHEN sum(held) > 0 THEN sum(current * held) / sum(held) END AS avg_current
FROM h GROUP BY ALL
"""

MACHINE_OUTAGES_SQL = f"""
WITH p AS (SELECT DISTINCT poll_id, machine_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, reason
           FROM ({decode.CLASSIFIED_MACHINE_POLLS_SQL}) c WHERE machine_id IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE reason IS NULL) OVER w AS run,
             min(CASE WHEN reason IS NULL THEN fetched_at END) OVER (
               PARTITION BY machine_id ORDER BY fetched_at, poll_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
      FROM p WINDOW w AS (PARTITION BY machine_id ORDER BY fetched_at, poll_id ROWS UNBOUNDED PRECEDING))
SELECT machine_id, arg_min(poll_id, (fetched_at, poll_id)) AS first_poll_id, min(fetched_at) AS started_at,
       any_value(next_ok) AS recovered_at, count(*) AS n_failed, arg_min(reason, (fetched_at, poll_id)) AS first_reason
FROM r WHERE reason IS NOT NULL GROUP BY machine_id, run
"""
