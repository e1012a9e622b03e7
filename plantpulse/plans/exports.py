"""Batch jobs over exported CSV lines: scans and the correlation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import align, csvscan
from plantpulse.sources.tables import read_table


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def csv_environment_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the exported env_data.csv files."""
    return csvscan.environment_rows(export_lines(spark, folder))


def csv_machine_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the exported machine_data.csv files."""
    return csvscan.machine_rows(export_lines(spark, folder))


def training_file_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows of the per-type training files, headers dropped."""
    return csvscan.training_rows(export_lines(spark, folder))


def correlate_current_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate current with the environment per type from the CSV exports.

    Environment rows pooled over all export folders count once per distinct
    (readtime, values); machine rows join on their UTC minute; running
    readings of the four known types are kept. The lathe row is the
    headline answer of the job.
    """
    lines = export_lines(spark, folder)
    env = csvscan.environment_rows(lines).select("readtime", "humidity", "pressure", "temperature").distinct()
    machines = csvscan.machine_rows(lines).select(
        F.monotonically_increasing_id().alias("poll_id"), "machine_id", "type", "reading_time", "current")
    aligned = align.minute_join(machines, env)
    kept = aligned.where((F.col("current") > 0) & F.col("type").isin(*align.MACHINE_TYPES))
    return align.correlations(kept, ["type"])


# Reference SQL (DuckDB, raw tables as views) stating each job's result.
CSV_ENVIRONMENT_SCAN_SQL = r"""
WITH l AS (SELECT line_id, file, line_no, regexp_replace(line, '\r$', '') AS text FROM export_lines
           WHERE file LIKE '%/env_data.csv'),
h AS (SELECT file, list_transform(string_split(text, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
      FROM l WHERE line_no = 1),
d AS (SELECT l.line_id, l.file, string_split(l.text, ',') AS f, h.names FROM l LEFT JOIN h USING (file)
      WHERE l.line_no <> 1 AND l.text <> ''),
v AS (SELECT line_id, file,
             regexp_replace(f[list_position(names, 'readtime')], '^\s+|\s+$', '', 'g') AS rt,
             trim(f[list_position(names, 'humidity')]) AS h, trim(f[list_position(names, 'pressure')]) AS p,
             trim(f[list_position(names, 'temperature')]) AS t FROM d)
SELECT line_id, file,
       CASE WHEN regexp_full_match(rt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(rt, '(Z|[+-]\d{2}:\d{2})$') THEN rt ELSE rt || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS readtime,
       CASE WHEN regexp_full_match(h, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(h AS DOUBLE) END AS humidity,
       CASE WHEN regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(p AS DOUBLE) END AS pressure,
       CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(t AS DOUBLE) END AS temperature
FROM v
"""

TRAINING_FILE_PARSE_SQL = r"""
WITH l AS (SELECT line_id, file, line_no, regexp_replace(line, '\r$', '') AS text FROM export_lines
           WHERE regexp_matches(file, '/(lathe|mill|saw|laser)\.csv$')),
h AS (SELECT file, lower(text) AS header FROM l WHERE line_no = 1),
k AS (SELECT l.line_id, regexp_extract(l.file, '([^/]+)\.csv$', 1) AS type, string_split(l.text, ',') AS f
      FROM l LEFT JOIN h USING (file) WHERE l.text <> '' AND lower(l.text) IS DISTINCT FROM h.header),
v AS (SELECT line_id, type, len(f) AS n,
             list_transform(f[1:4], lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)')
                                         THEN CAST(trim(x) AS DOUBLE) END) AS x FROM k)
SELECT line_id, type, x[1] AS current, x[2] AS temperature, x[3] AS pressure, x[4] AS humidity
FROM v WHERE n = 5 AND x[1] IS NOT NULL AND x[2] IS NOT NULL AND x[3] IS NOT NULL AND x[4] IS NOT NULL
"""

NORMALIZED_FEATURES_SQL = f"""
SELECT line_id, type, current AS label,
       CASE WHEN nrm > 0 THEN [temperature / nrm, pressure / nrm, humidity / nrm] ELSE [0.0, 0.0, 0.0] END AS features
FROM (SELECT *, sqrt(temperature * temperature + pressure * pressure + humidity * humidity) AS nrm
      FROM ({TRAINING_FILE_PARSE_SQL}) t) n
"""

CSV_MACHINE_SCAN_SQL = r"""
WITH l AS (SELECT line_id, file, line_no, regexp_replace(line, '\r$', '') AS text FROM export_lines
           WHERE file LIKE '%/machine_data.csv'),
s AS (SELECT line_id, file, line_no,
             list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda x: CASE WHEN x = '' THEN NULL
                                           WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM l WHERE text <> ''),
h AS (SELECT file, list_transform(f, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
      FROM s WHERE line_no = 1),
d AS (SELECT s.line_id, s.file, s.f, h.names FROM s LEFT JOIN h USING (file) WHERE s.line_no <> 1),
v AS (SELECT line_id, file, f[list_position(names, 'machine_id')] AS machine_id,
             trim(f[list_position(names, 'current')]) AS c, trim(f[list_position(names, 'current_alert')]) AS a,
             f[list_position(names, 'location')] AS location, f[list_position(names, 'name')] AS name,
             f[list_position(names, 'state')] AS state,
             regexp_replace(f[list_position(names, 'reading_time')], '^\s+|\s+$', '', 'g') AS rt,
             f[list_position(names, 'type')] AS type FROM d)
SELECT line_id, file, machine_id,
       CASE WHEN regexp_full_match(c, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(c AS DOUBLE) END AS current,
       CASE WHEN regexp_full_match(a, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(a AS DOUBLE) END AS current_alert,
       location, name, state,
       CASE WHEN regexp_full_match(rt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 AND epoch_us(TRY_CAST(CASE WHEN regexp_matches(rt, '(Z|[+-]\d{2}:\d{2})$') THEN rt ELSE rt || '+00:00' END AS TIMESTAMPTZ)) <> 0
            THEN TRY_CAST(CASE WHEN regexp_matches(rt, '(Z|[+-]\d{2}:\d{2})$') THEN rt ELSE rt || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS reading_time,
       type
FROM v
"""
