"""Decode raw poll responses into typed readings, with a reject reason.

Each raw row is classified once with column expressions; accepted rows carry
``reason`` NULL. Rejects keep the stored row and the first failing check, so
accepted and rejected polls partition the distinct poll ids. Nothing here
shuffles except the poll-id de-duplication, which is needed because a
redelivered copy of a poll repeats the row exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.numbers import finite_double
from plantpulse.functions.text import last_path_segment
from plantpulse.functions.timeparse import parse_iso_timestamp

# JSON fields of a machine payload, read as text so that numbers, quoted
# numbers, NaN and null can be told apart after parsing.
MACHINE_BODY_SCHEMA = (
    "current: string, current_alert: string, location: string, name: string, "
    "state: string, timestamp: string, type: string"
)

# Environment payload: three [time, value] pairs, as JSON text.
ENV_BODY_SCHEMA = "humidity: string, pressure: string, temperature: string"

READING_COLUMNS = [
    "poll_id", "machine_id", "fetched_at", "reading_time", "current",
    "current_alert", "location", "name", "state", "type",
]

ENV_COLUMNS = ["poll_id", "fetched_at", "readtime", "humidity", "pressure", "temperature"]


def sole_value(body: Column, kind: str, seal: str, sealed: Callable[[Column], Column]) -> Column:
    """The body parsed as ``kind`` if it is one JSON value and nothing else, else NULL.

    The parser ignores what follows a complete value. So the body is parsed as the
    first of two elements of an array; the second, ``seal`` with the body's hash
    in place of ``#``, only follows it directly if the body is a single value.
    ``sealed`` reads the hash back. The lambda binds the parsed array, so that the
    checks don't parse it again.
    """
    mark = F.xxhash64(body).cast("string")
    before, after = seal.split("#")
    text = F.concat(F.lit("["), body, F.lit("," + before), mark, F.lit(after + "]"))
    parsed = F.from_json(text, f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(parsed), lambda both: F.when(
        (F.size(both) == 2) & (sealed(F.get(both, 1)) == mark), F.get(both, 0))), 0)


def _json_object(body: Column, schema: str) -> Column:
    """The body as a struct if it is a JSON object, else NULL."""
    return sole_value(body, f"struct<{schema}, _seal: string>", '{"_seal":"#"}', lambda x: x["_seal"])


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` = ``value``, evaluated exactly once per row.

    The value comes out of a one-element ``explode``. Filters on fields
    derived from it (such as ``reason IS NULL``) then stay above it; were it
    a plain projection, predicate push-down would substitute the expression
    (JSON parsing, regular expressions) into every place the filter and the
    projection use it and evaluate it several times per row.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _parse_once(polls: DataFrame, schema: str) -> DataFrame:
    """Add ``_j``, the body parsed with ``schema``, computed once per row."""
    return once(polls, "_j", _json_object(F.col("body"), schema))


def classify_machine_polls(polls: DataFrame) -> DataFrame:
    """Add the decoded reading columns and ``reason`` to raw machine polls.

    Checks, first failure wins: ``status`` (not 200), ``body`` (not a JSON
    object), ``current`` (not a finite number), ``timestamp`` (not an ISO-8601
    date-time), ``machine_id`` (URL without a non-empty path segment).
    ``current_alert`` is kept when it is a finite number; text attributes are
    kept exactly as sent.
    """
    fields = F.struct(
        last_path_segment(F.col("url")).alias("machine_id"),
        parse_iso_timestamp(F.col("_j.timestamp")).alias("reading_time"),
        finite_double(F.col("_j.current")).alias("current"),
        finite_double(F.col("_j.current_alert")).alias("current_alert"),
        F.col("_j").isNotNull().alias("body_ok"),
    )
    decoded = once(_parse_once(polls, MACHINE_BODY_SCHEMA), "_d", fields)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col("_d.body_ok"), F.lit("body"))
        .when(F.col("_d.current").isNull(), F.lit("current"))
        .when(F.col("_d.reading_time").isNull(), F.lit("timestamp"))
        .when(F.col("_d.machine_id").isNull(), F.lit("machine_id"))
    )
    return decoded.select(
        *polls.columns,
        F.col("_d.machine_id").alias("machine_id"),
        F.col("_d.reading_time").alias("reading_time"),
        F.col("_d.current").alias("current"),
        F.col("_d.current_alert").alias("current_alert"),
        F.col("_j.location").alias("location"),
        F.col("_j.name").alias("name"),
        F.col("_j.state").alias("state"),
        F.col("_j.type").alias("type"),
        reason.alias("reason"),
    )


def accepted_readings(polls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted machine readings, one row per distinct poll id.

    Only ``columns`` are carried through the de-duplication shuffle, so each
    job moves just the fields it needs.
    """
    cols = columns or READING_COLUMNS
    if "poll_id" not in cols:
        cols = ["poll_id", *cols]
    return (
        classify_machine_polls(polls)
        .where(F.col("reason").isNull())
        .select(*cols)
        .dropDuplicates(["poll_id"])
    )


def machine_rejects(polls: DataFrame) -> DataFrame:
    """Rejected machine polls, once per poll id, with the first failing check."""
    return (
        classify_machine_polls(polls)
        .where(F.col("reason").isNotNull())
        .select("poll_id", "url", "fetched_at", "status", "body", "reason")
        .dropDuplicates(["poll_id"])
    )


def reading_minutes(polls: DataFrame) -> DataFrame:
    """Reading-time text of every good machine response, parsed and floored.

    Covers polls with status 200 whose body is a JSON object with a string
    ``timestamp``; unparseable text yields NULL times rather than dropping.
    """
    value = F.col("_j.timestamp")
    rows = (
        _parse_once(polls.where(F.col("status") == 200).select("poll_id", "body"), "timestamp: variant")
        .where(F.schema_of_variant(value) == "STRING")
        .select("poll_id", value.cast("string").alias("timestamp_text"))
        .dropDuplicates(["poll_id"])
    )
    reading_time = parse_iso_timestamp(F.col("timestamp_text"))
    return rows.select(
        "poll_id", "timestamp_text",
        reading_time.alias("reading_time"),
        F.date_trunc("minute", reading_time).alias("minute"),
    )


def _pair_ok(pair: Column) -> Column:
    return pair.isNotNull() & (F.size(pair) >= 2)


def classify_env_polls(polls: DataFrame) -> DataFrame:
    """Add decoded environment columns and ``reason`` to raw sensor polls.

    Checks, first failure wins: ``status``, ``body`` (not a JSON object),
    ``missing`` (a key absent or not a pair), ``value`` (a value not a finite
    number), ``time`` (the humidity pair's time unparseable). The reading time
    of a poll is the humidity pair's time; the other times are ignored.
    """
    h, p, t = (F.from_json(f"_j.{name}", "array<string>") for name in ("humidity", "pressure", "temperature"))
    fields = F.struct(
        parse_iso_timestamp(F.get(h, 0), allow_space=True).alias("readtime"),
        finite_double(F.get(h, 1)).alias("humidity"),
        finite_double(F.get(p, 1)).alias("pressure"),
        finite_double(F.get(t, 1)).alias("temperature"),
        F.col("_j").isNotNull().alias("body_ok"),
        (_pair_ok(h) & _pair_ok(p) & _pair_ok(t)).alias("pairs_ok"),
    )
    decoded = once(_parse_once(polls, ENV_BODY_SCHEMA), "_d", fields)
    d = {c: F.col(f"_d.{c}") for c in ("readtime", "humidity", "pressure", "temperature")}
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col("_d.body_ok"), F.lit("body"))
        .when(~F.col("_d.pairs_ok"), F.lit("missing"))
        .when(d["humidity"].isNull() | d["pressure"].isNull() | d["temperature"].isNull(), F.lit("value"))
        .when(d["readtime"].isNull(), F.lit("time"))
    )
    return decoded.select(*polls.columns, *[v.alias(k) for k, v in d.items()], reason.alias("reason"))


def accepted_env(polls: DataFrame) -> DataFrame:
    """Accepted environment polls, one row per distinct poll id."""
    return (
        classify_env_polls(polls)
        .where(F.col("reason").isNull())
        .select(*ENV_COLUMNS)
        .dropDuplicates(["poll_id"])
    )


def env_rejects(polls: DataFrame) -> DataFrame:
    """Rejected environment polls, once per poll id, with the first failing check."""
    return (
        classify_env_polls(polls)
        .where(F.col("reason").isNotNull())
        .select("poll_id", "fetched_at", "status", "body", "reason")
        .dropDuplicates(["poll_id"])
    )


# Reference SQL (DuckDB) stating the same decoding over the raw
# ``machine_polls`` view: every row with its machine id, decoded fields and
# reject reason (NULL when accepted). Queries build on it as a CTE. All
# times are converted to UTC wall-clock timestamps, so results do not depend
# on the connection's time zone.
CLASSIFIED_MACHINE_POLLS_SQL = r"""
SELECT poll_id, url, fetched_at, status, body, machine_id, reading_time, current, current_alert,
       location, name, state, type,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status'
            WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'body'
            WHEN current IS NULL THEN 'current'
            WHEN reading_time IS NULL THEN 'timestamp'
            WHEN machine_id IS NULL THEN 'machine_id' END AS reason
FROM (
  SELECT *,
         CASE WHEN cur_num IS NOT NULL AND isfinite(cur_num) THEN cur_num END AS current,
         CASE WHEN alert_num IS NOT NULL AND isfinite(alert_num) THEN alert_num END AS current_alert,
         CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                   AND epoch_us(TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || '+00:00' END AS TIMESTAMPTZ)) <> 0
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS reading_time
  FROM (
    SELECT poll_id, url, fetched_at, status, body, jb,
           NULLIF(regexp_extract(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1),
                                 '([^/]+)/*$', 1), '') AS machine_id,
           TRY_CAST(json_extract_string(jb, '$.current') AS DOUBLE) AS cur_num,
           TRY_CAST(json_extract_string(jb, '$.current_alert') AS DOUBLE) AS alert_num,
           json_extract_string(jb, '$.timestamp') AS ts_text,
           json_extract_string(jb, '$.location') AS location,
           json_extract_string(jb, '$.name') AS name,
           json_extract_string(jb, '$.state') AS state,
           json_extract_string(jb, '$.type') AS type
    FROM (SELECT DISTINCT poll_id, url, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status, body,
                          CASE WHEN json_valid(body) THEN body END AS jb FROM machine_polls) raw
  ) fields
) typed
"""

# Accepted readings, one row per poll id (DuckDB).
ACCEPTED_READINGS_SQL = f"""
SELECT poll_id, machine_id, fetched_at, reading_time, current, current_alert, location, name, state, type
FROM ({CLASSIFIED_MACHINE_POLLS_SQL}) c WHERE reason IS NULL
"""

# Rejected polls with their first failing check (DuckDB).
MACHINE_REJECTS_SQL = f"""
SELECT poll_id, url, fetched_at, status, body, reason
FROM ({CLASSIFIED_MACHINE_POLLS_SQL}) c WHERE reason IS NOT NULL
"""

# Sensor polls with decoded values and reject reason (DuckDB).
CLASSIFIED_ENV_POLLS_SQL = r"""
SELECT poll_id, fetched_at, status, body, readtime, humidity, pressure, temperature,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status'
            WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'body'
            WHEN NOT (coalesce(json_type(jb, '$.humidity') = 'ARRAY' AND json_array_length(jb, '$.humidity') >= 2, false)
                  AND coalesce(json_type(jb, '$.pressure') = 'ARRAY' AND json_array_length(jb, '$.pressure') >= 2, false)
                  AND coalesce(json_type(jb, '$.temperature') = 'ARRAY' AND json_array_length(jb, '$.temperature') >= 2, false))
                 THEN 'missing'
            WHEN humidity IS NULL OR pressure IS NULL OR temperature IS NULL THEN 'value'
            WHEN readtime IS NULL THEN 'time' END AS reason
FROM (
  SELECT *,
         CASE WHEN isfinite(h) THEN h END AS humidity,
         CASE WHEN isfinite(p) THEN p END AS pressure,
         CASE WHEN isfinite(t) THEN t END AS temperature,
         CASE WHEN regexp_full_match(ht, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                   AND epoch_us(TRY_CAST(CASE WHEN regexp_matches(ht, '(Z|[+-]\d{2}:\d{2})$') THEN ht ELSE ht || '+00:00' END AS TIMESTAMPTZ)) <> 0
              THEN TRY_CAST(CASE WHEN regexp_matches(ht, '(Z|[+-]\d{2}:\d{2})$') THEN ht ELSE ht || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS readtime
  FROM (
    SELECT poll_id, fetched_at, status, body, jb,
           TRY_CAST(json_extract_string(jb, '$.humidity[1]') AS DOUBLE) AS h,
           TRY_CAST(json_extract_string(jb, '$.pressure[1]') AS DOUBLE) AS p,
           TRY_CAST(json_extract_string(jb, '$.temperature[1]') AS DOUBLE) AS t,
           json_extract_string(jb, '$.humidity[0]') AS ht
    FROM (SELECT DISTINCT poll_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status, body,
                          CASE WHEN json_valid(body) THEN body END AS jb FROM env_polls) raw
  ) fields
) typed
"""

# Accepted sensor polls, one row per poll id (DuckDB).
ACCEPTED_ENV_SQL = f"""
SELECT poll_id, fetched_at, readtime, humidity, pressure, temperature
FROM ({CLASSIFIED_ENV_POLLS_SQL}) c WHERE reason IS NULL
"""

# Sensor polls failing validation (DuckDB).
ENV_REJECTS_SQL = f"""
SELECT poll_id, fetched_at, status, body, reason
FROM ({CLASSIFIED_ENV_POLLS_SQL}) c WHERE reason IS NOT NULL
"""
