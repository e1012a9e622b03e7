"""Batch jobs over the environment feed and the machine catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import catalog, decode, environment, keyed, sweeps
from plantpulse.operators.joins import settled
from plantpulse.plans.machines import readings
from plantpulse.sources.tables import read_table


def env_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "env_polls")


def decode_environment_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per accepted sensor poll; readtime from the humidity pair."""
    return decode.accepted_env(env_polls(spark, folder))


def environment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor polls that fail validation, with the first failing check."""
    return decode.env_rejects(env_polls(spark, folder))


def env_data(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed env_data table: latest accepted poll per readtime."""
    return keyed.env_data(env_polls(spark, folder))


def environment_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly min, mean and max of each measure from env_data."""
    return environment.hourly_summary(env_data(spark, folder))


def environment_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Reading minutes whose polls disagree, with first and final values."""
    return environment.revisions(decode.accepted_env(env_polls(spark, folder)))


def environment_minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with machine readings but no environment reading."""
    rows = readings(spark, folder, ["machine_id", "reading_time"])
    return environment.minute_gaps(rows, settled(env_data(spark, folder), "env-data"))


def fill_environment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated environment of minutes that have machine readings only."""
    env = settled(env_data(spark, folder), "env-data")
    gaps = environment.minute_gaps(readings(spark, folder, ["machine_id", "reading_time"]), env)
    return environment.fill_gaps(settled(gaps.select("minute"), "gaps"), env)


def environment_latest_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Latest accepted sensor reading per hour (batch form of the live view)."""
    return environment.latest_per_hour(decode.accepted_env(env_polls(spark, folder)))


def machine_catalog(spark: SparkSession, folder: str, root: str = catalog.DEFAULT_API_ROOT) -> DataFrame:
    """One row per machine listed in any good catalog fetch."""
    polls = read_table(spark, folder, "catalog_polls")
    return catalog.machine_catalog(catalog.catalog_members(polls, root))


def catalog_changes(spark: SparkSession, folder: str, root: str = catalog.DEFAULT_API_ROOT) -> DataFrame:
    """Machines added or removed between consecutive good catalog fetches."""
    return catalog.catalog_changes(read_table(spark, folder, "catalog_polls"), read_table(spark, folder, "sweep_pollers"), root)


def sweep_poll_lists(spark: SparkSession, folder: str, root: str = catalog.DEFAULT_API_ROOT) -> DataFrame:
    """Machines that each polling sweep has to visit, from its poller's last good list."""
    return sweeps.poll_lists(read_table(spark, folder, "catalog_polls"), read_table(spark, folder, "sweep_pollers"), root)


def sweep_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed machines that each polling sweep polled, read and missed."""
    polls = decode.classify_machine_polls(read_table(spark, folder, "machine_polls"))
    return sweeps.coverage(settled(polls.select("sweep_id", "machine_id", "reason"), "polls"),
                           sweep_poll_lists(spark, folder), read_table(spark, folder, "catalog_polls"),
                           read_table(spark, folder, "sweep_pollers"))


# Reference SQL (DuckDB, raw tables as views) stating each job's result.
DECODE_ENVIRONMENT_PAYLOADS_SQL = decode.ACCEPTED_ENV_SQL
ENVIRONMENT_REJECTS_SQL = decode.ENV_REJECTS_SQL

ENV_DATA_SQL = f"""
SELECT readtime, pressure, temperature, humidity FROM ({decode.ACCEPTED_ENV_SQL}) e
QUALIFY row_number() OVER (PARTITION BY readtime ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

ENVIRONMENT_HOURLY_SUMMARY_SQL = f"""
SELECT date_trunc('hour', readtime) AS hour, count(*) AS n_minutes,
       min(temperature) AS min_temperature, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(pressure) AS min_pressure, avg(pressure) AS avg_pressure, max(pressure) AS max_pressure,
       min(humidity) AS min_humidity, avg(humidity) AS avg_humidity, max(humidity) AS max_humidity
FROM ({ENV_DATA_SQL}) e GROUP BY ALL
"""

ENVIRONMENT_REVISIONS_SQL = f"""
WITH e AS ({decode.ACCEPTED_ENV_SQL})
SELECT readtime, count(*) AS n_polls, count(DISTINCT (humidity, pressure, temperature)) AS n_versions,
       arg_min(pressure, (fetched_at, poll_id)) AS first_pressure,
       arg_max(pressure, (fetched_at, poll_id)) AS final_pressure,
       arg_min(temperature, (fetched_at, poll_id)) AS first_temperature,
       arg_max(temperature, (fetched_at, poll_id)) AS final_temperature
FROM e GROUP BY readtime HAVING count(DISTINCT (humidity, pressure, temperature)) > 1
"""

ENVIRONMENT_MINUTE_GAPS_SQL = f"""
WITH r AS ({decode.ACCEPTED_READINGS_SQL}), env AS ({ENV_DATA_SQL})
SELECT date_trunc('minute', reading_time) AS minute, count(*) AS n_readings,
       count(DISTINCT machine_id) AS n_machines
FROM r WHERE date_trunc('minute', reading_time) NOT IN (SELECT readtime FROM env)
GROUP BY ALL
"""

STREAM_ENVIRONMENT_LATEST_SQL = f"""
SELECT date_trunc('hour', readtime) AS hour, readtime, pressure, temperature, humidity
FROM ({decode.ACCEPTED_ENV_SQL}) e
QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', readtime)
                           ORDER BY readtime DESC, fetched_at DESC, poll_id DESC) = 1
"""

_CATALOG_MEMBERS = r"""
good AS (
  SELECT sweep_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CAST(body AS JSON) AS j FROM catalog_polls
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
members AS (
  SELECT sweep_id, fetched_at, pos, url,
         NULLIF(regexp_extract(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1),
                               '([^/]+)/*$', 1), '') AS machine_id
  FROM (SELECT sweep_id, fetched_at, generate_subscripts(CAST(j AS VARCHAR[]), 1) AS pos,
               regexp_replace(replace(unnest(CAST(j AS VARCHAR[])), '$API_ROOT',
                                      'https://api.plant-telemetry.example/api/v1'), '^\s+|\s+$', '', 'g') AS url
        FROM good) u)"""

MACHINE_CATALOG_SQL = f"""
WITH {_CATALOG_MEMBERS}
SELECT machine_id, arg_max(url, (fetched_at, sweep_id)) AS url, min(fetched_at) AS first_listed,
       max(fetched_at) AS last_listed, count(DISTINCT sweep_id) AS n_fetches
FROM members WHERE machine_id IS NOT NULL GROUP BY machine_id
"""

CATALOG_CHANGES_SQL = f"""
WITH {_CATALOG_MEMBERS},
fetches AS (SELECT DISTINCT g.sweep_id, g.fetched_at, p.poller_id FROM good g LEFT JOIN sweep_pollers p USING (sweep_id)),
pairs AS (SELECT sweep_id, fetched_at,
                 lag(sweep_id) OVER (PARTITION BY poller_id ORDER BY fetched_at, sweep_id) AS prev FROM fetches),
sets AS (SELECT DISTINCT sweep_id, machine_id FROM members WHERE machine_id IS NOT NULL)
SELECT p.sweep_id, p.fetched_at, s.machine_id, 'added' AS change FROM pairs p JOIN sets s ON s.sweep_id = p.sweep_id
WHERE p.prev IS NOT NULL AND s.machine_id NOT IN (SELECT machine_id FROM sets WHERE sweep_id = p.prev)
UNION ALL
SELECT p.sweep_id, p.fetched_at, s.machine_id, 'removed' FROM pairs p JOIN sets s ON s.sweep_id = p.prev
WHERE s.machine_id NOT IN (SELECT machine_id FROM sets WHERE sweep_id = p.sweep_id)
"""

SWEEP_POLL_LISTS_SQL = f"""
WITH {_CATALOG_MEMBERS},
used AS (
  SELECT c.sweep_id, p.poller_id,
         max(CASE WHEN g.sweep_id IS NOT NULL THEN (c.fetched_at, c.sweep_id) END) OVER (
           PARTITION BY p.poller_id ORDER BY c.fetched_at, c.sweep_id ROWS UNBOUNDED PRECEDING)[2] AS list_sweep_id
  FROM catalog_polls c LEFT JOIN good g ON g.sweep_id = c.sweep_id LEFT JOIN sweep_pollers p ON p.sweep_id = c.sweep_id),
lists AS (SELECT sweep_id, machine_id, arg_min(url, pos) AS url FROM members WHERE machine_id IS NOT NULL GROUP BY ALL)
SELECT u.sweep_id, l.machine_id, u.poller_id, l.url, u.list_sweep_id, u.list_sweep_id <> u.sweep_id AS is_old
FROM used u JOIN lists l ON l.sweep_id = u.list_sweep_id
"""

SWEEP_COVERAGE_SQL = f"""
WITH l AS ({SWEEP_POLL_LISTS_SQL}),
p AS (SELECT m.sweep_id, c.machine_id, bool_or(c.reason IS NULL) AS ok
      FROM ({decode.CLASSIFIED_MACHINE_POLLS_SQL}) c JOIN (SELECT DISTINCT poll_id, sweep_id FROM machine_polls) m USING (poll_id)
      WHERE c.machine_id IS NOT NULL GROUP BY ALL),
own AS (SELECT DISTINCT machine_id FROM p WHERE sweep_id IS NULL),
v AS (SELECT coalesce(l.sweep_id, p.sweep_id) AS sweep_id, l.machine_id AS listed, p.machine_id AS polled, p.ok
      FROM (SELECT * FROM l WHERE machine_id NOT IN (SELECT * FROM own)) l
      FULL JOIN (SELECT * FROM p WHERE machine_id NOT IN (SELECT * FROM own)) p
      ON l.sweep_id = p.sweep_id AND l.machine_id = p.machine_id),
s AS (SELECT sweep_id FROM catalog_polls UNION SELECT sweep_id FROM machine_polls WHERE sweep_id IS NOT NULL)
SELECT s.sweep_id, any_value(q.poller_id) AS poller_id, count(listed) AS n_listed,
       count(*) FILTER (WHERE listed IS NOT NULL AND polled IS NOT NULL) AS n_polled,
       count(*) FILTER (WHERE listed IS NOT NULL AND ok) AS n_read,
       count(*) FILTER (WHERE listed IS NOT NULL AND polled IS NULL) AS n_missed,
       count(*) FILTER (WHERE listed IS NULL AND polled IS NOT NULL) AS n_unlisted
FROM s LEFT JOIN v ON v.sweep_id = s.sweep_id LEFT JOIN sweep_pollers q ON q.sweep_id = s.sweep_id
GROUP BY s.sweep_id
"""

FILL_ENVIRONMENT_GAPS_SQL = f"""
WITH g AS ({ENVIRONMENT_MINUTE_GAPS_SQL}), e AS ({ENV_DATA_SQL}),
n AS (SELECT minute, (SELECT max(readtime) FROM e WHERE readtime < minute) AS b,
             (SELECT min(readtime) FROM e WHERE readtime > minute) AS a FROM g)
SELECT n.minute, n.b AS before_readtime, n.a AS after_readtime,
       x.temperature + (y.temperature - x.temperature) * (epoch_us(minute) - epoch_us(b)) / (epoch_us(a) - epoch_us(b)) AS temperature,
       x.pressure + (y.pressure - x.pressure) * (epoch_us(minute) - epoch_us(b)) / (epoch_us(a) - epoch_us(b)) AS pressure,
       x.humidity + (y.humidity - x.humidity) * (epoch_us(minute) - epoch_us(b)) / (epoch_us(a) - epoch_us(b)) AS humidity
FROM n LEFT JOIN e x ON x.readtime = n.b LEFT JOIN e y ON y.readtime = n.a
"""
