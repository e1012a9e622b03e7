"""Batch jobs for minute alignment, correlation and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import align, decode, environment, quality, wear
from plantpulse.operators.joins import settled
from plantpulse.plans.environment import ENV_DATA_SQL, env_data, env_polls
from plantpulse.plans.machines import machine_polls, readings

ALIGN_INPUT = ["machine_id", "type", "reading_time", "current"]


def minute_join(spark: SparkSession, folder: str) -> DataFrame:
    """Readings aligned with the environment reading of the same minute."""
    return align.minute_join(readings(spark, folder, ALIGN_INPUT), settled(env_data(spark, folder), "env-data"))


def typed_running(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the running filter whose type is one of the known ones."""
    return running_filter(spark, folder).where(F.col("type").isin(*align.MACHINE_TYPES))


def environment_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Amperes that each degree, hectopascal and percent of humidity adds, per machine type."""
    return wear.environment_effects(typed_running(spark, folder))


def machine_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Machines whose daily current departs from what their past and the day's environment explain."""
    return wear.machine_drift(typed_running(spark, folder))


def running_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Minute-aligned readings with current > 0."""
    return align.running(minute_join(spark, folder))


def type_slices(spark: SparkSession, folder: str,
                types: tuple[str, ...] = align.MACHINE_TYPES) -> DataFrame:
    """Training columns per machine type from running, aligned readings."""
    return align.type_slices(running_filter(spark, folder), types)


def correlations_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of current with each measure per machine type."""
    return align.correlations(type_slices(spark, folder), ["type"])


def correlations_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of current with each measure per machine."""
    return align.correlations(running_filter(spark, folder), ["machine_id"])


def correlations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily correlation per machine type, to watch the relation drift."""
    rows = running_filter(spark, folder).where(F.col("type").isin(*align.MACHINE_TYPES))
    return align.correlations(rows.withColumn("day", F.to_date("readtime")), ["type", "day"])


def hourly_current_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean current per type beside the hour's mean environment."""
    env = settled(env_data(spark, folder), "env-data")
    rows = align.running(align.minute_join(readings(spark, folder, ALIGN_INPUT), env)).where(
        F.col("type").isin(*align.MACHINE_TYPES))
    return align.hourly_current_environment(rows, environment.hourly_summary(env))


def late_arrivals_report(spark: SparkSession, folder: str, threshold_seconds: float = 300) -> DataFrame:
    """How late polls arrive relative to their reading time, per feed and day."""
    machine = readings(spark, folder, ["reading_time", "fetched_at"])
    env = decode.accepted_env(env_polls(spark, folder))
    return quality.late_arrivals(machine, env, threshold_seconds)


def duplicate_poll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies and repeated readings per machine."""
    return quality.duplicate_polls(decode.classify_machine_polls(machine_polls(spark, folder)))


def poll_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate of machine polls per machine and hour, by kind."""
    classified = decode.classify_machine_polls(machine_polls(spark, folder)).select(
        "poll_id", "machine_id", "fetched_at", "status", "reason").dropDuplicates(["poll_id"])
    return quality.failure_rates(classified)


def poll_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-delay percentiles per machine."""
    return quality.latency_percentiles(readings(spark, folder, ["machine_id", "reading_time", "fetched_at"]))


def current_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate current percentiles per type for running machines."""
    rows = readings(spark, folder, ["type", "current"]).where(
        (F.col("current") > 0) & F.col("type").isin(*align.MACHINE_TYPES))
    return quality.current_percentiles(rows)


def distinct_readings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct polls, readings and machines per day."""
    return quality.distinct_per_day(readings(spark, folder, ["machine_id", "reading_time"]))


def machine_attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's raw attribute spellings with counts and first/last sightings."""
    cols = ["machine_id", "reading_time", "type", "state", "name", "location"]
    return quality.attribute_variants(readings(spark, folder, cols))


# Reference SQL (DuckDB, raw tables as views) stating each job's result.
MINUTE_JOIN_SQL = f"""
WITH r AS ({decode.ACCEPTED_READINGS_SQL}), env AS ({ENV_DATA_SQL})
SELECT poll_id, machine_id, type, reading_time, current, readtime, temperature, pressure, humidity
FROM r JOIN env ON env.readtime = date_trunc('minute', r.reading_time)
"""
RUNNING_FILTER_SQL = f"SELECT * FROM ({MINUTE_JOIN_SQL}) j WHERE current > 0"
STREAM_MINUTE_ALIGNMENT_SQL = MINUTE_JOIN_SQL
TYPE_SLICES_SQL = f"""
SELECT poll_id, current, temperature, pressure, humidity, type FROM ({RUNNING_FILTER_SQL}) j
WHERE type IN ('lathe', 'mill', 'saw', 'laser')
"""


def _corr_sql(x: str) -> str:
    pair = f"current IS NOT NULL AND {x} IS NOT NULL"
    xs, ys = f"CASE WHEN {pair} THEN {x} END", f"CASE WHEN {pair} THEN current END"
    den = f"stddev_pop({xs}) * stddev_pop({ys})"
    varies = f"min({xs}) < max({xs}) AND min({ys}) < max({ys})"
    return (f"CASE WHEN count({xs}) >= 2 AND {varies} AND {den} > 0 THEN covar_pop({ys}, {xs}) / ({den}) END "
            f"AS corr_{x}")


_CORRS = ", ".join(_corr_sql(x) for x in ("temperature", "pressure", "humidity"))
CORRELATIONS_BY_TYPE_SQL = f"SELECT type, count(*) AS n, {_CORRS} FROM ({TYPE_SLICES_SQL}) s GROUP BY type"
CORRELATIONS_BY_MACHINE_SQL = f"SELECT machine_id, count(*) AS n, {_CORRS} FROM ({RUNNING_FILTER_SQL}) s GROUP BY machine_id"
CORRELATIONS_BY_DAY_SQL = f"""
SELECT type, CAST(readtime AS DATE) AS day, count(*) AS n, {_CORRS} FROM ({RUNNING_FILTER_SQL}) s
WHERE type IN ('lathe', 'mill', 'saw', 'laser') GROUP BY ALL
"""

HOURLY_CURRENT_ENVIRONMENT_SQL = f"""
WITH cur AS (SELECT type, date_trunc('hour', reading_time) AS hour, count(*) AS n_readings,
                    avg(current) AS avg_current
             FROM ({RUNNING_FILTER_SQL}) s WHERE type IN ('lathe', 'mill', 'saw', 'laser') GROUP BY ALL),
env AS (SELECT date_trunc('hour', readtime) AS hour, avg(temperature) AS avg_temperature,
               avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity FROM ({ENV_DATA_SQL}) e GROUP BY ALL)
SELECT type, hour, n_readings, avg_current, avg_temperature, avg_pressure, avg_humidity FROM cur JOIN env USING (hour)
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH d AS (
  SELECT 'machine' AS feed, CAST(reading_time AS DATE) AS day,
         (epoch_us(fetched_at) - epoch_us(reading_time)) / 1e6 AS delay FROM ({decode.ACCEPTED_READINGS_SQL}) r
  UNION ALL
  SELECT 'environment', CAST(readtime AS DATE), (epoch_us(fetched_at) - epoch_us(readtime)) / 1e6
  FROM ({decode.ACCEPTED_ENV_SQL}) e)
SELECT feed, day, count(*) AS n_polls, count(*) FILTER (WHERE delay > 300) AS n_late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM d GROUP BY ALL
"""

DUPLICATE_POLL_REPORT_SQL = f"""
WITH c AS ({decode.CLASSIFIED_MACHINE_POLLS_SQL}),
raw AS (SELECT NULLIF(regexp_extract(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1),
                                     '([^/]+)/*$', 1), '') AS machine_id, poll_id FROM machine_polls)
SELECT machine_id, n_rows, n_polls, n_rows - n_polls AS n_redelivered, n_readings, n_keys,
       n_readings - n_keys AS n_repeated
FROM (SELECT machine_id, count(*) AS n_rows, count(DISTINCT poll_id) AS n_polls FROM raw GROUP BY ALL) a
JOIN (SELECT machine_id, count(*) FILTER (WHERE reason IS NULL) AS n_readings,
             count(DISTINCT CASE WHEN reason IS NULL THEN reading_time END) AS n_keys FROM c GROUP BY ALL) b
USING (machine_id)
"""

POLL_FAILURE_RATES_SQL = f"""
SELECT machine_id, date_trunc('hour', fetched_at) AS hour, count(*) AS n_polls,
       count(*) FILTER (WHERE status IS NULL) AS n_timeout,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
       count(*) FILTER (WHERE status = 200 AND reason IS NOT NULL) AS n_rejected,
       (count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE status IS NOT NULL AND status <> 200)
        + count(*) FILTER (WHERE status = 200 AND reason IS NOT NULL)) / count(*) AS failure_rate
FROM ({decode.CLASSIFIED_MACHINE_POLLS_SQL}) c GROUP BY ALL
"""

MACHINE_ATTRIBUTE_VARIANTS_SQL = f"""
WITH r AS ({decode.ACCEPTED_READINGS_SQL}),
a AS (SELECT machine_id, reading_time, 'type' AS attribute, type AS value FROM r
      UNION ALL SELECT machine_id, reading_time, 'state', state FROM r
      UNION ALL SELECT machine_id, reading_time, 'name', name FROM r
      UNION ALL SELECT machine_id, reading_time, 'location', location FROM r)
SELECT machine_id, attribute, value, count(*) AS n, min(reading_time) AS first_seen, max(reading_time) AS last_seen
FROM a GROUP BY ALL
"""
