"""Scans of exported CSV files delivered as one row per line.

Lines arrive as (line_id, file, line_no, line). Line 1 of each file is its
header; columns are located by header name, so files with reordered columns
parse correctly. The header table has one row per file and is broadcast
after a size check; data lines are never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.numbers import decimal_or_null
from plantpulse.functions.text import trim_ws
from plantpulse.functions.timeparse import parse_iso_timestamp
from plantpulse.operators.joins import settled

TRAINING_TYPES = ("lathe", "mill", "saw", "laser")
# A field with the comma before it; a quoted field may hold commas and doubled quotes.
_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def quoted_fields(line: Column) -> Column:
    """Split one CSV line into an array of field texts, honouring quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    inner = lambda x: F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda x: F.when(x.rlike('(?s)^".*"$') & (F.length(x) > 1), inner(x)).otherwise(x))


def plain_fields(line: Column) -> Column:
    """Split one CSV line on every comma (files without quoting)."""
    return F.split(line, ",", -1)


def files_ending(lines: DataFrame, *names: str) -> DataFrame:
    """Lines of files whose name ends with '/<name>' for one of ``names``."""
    cond = F.lit(False)
    for name in names:
        cond = cond | F.col("file").endswith(f"/{name}")
    return lines.where(cond)


def _with_header(lines: DataFrame, split) -> DataFrame:
    """Data lines (not line 1, not empty) with their file's header names."""
    text = strip_cr(F.col("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file", F.transform(split(text), lambda c: F.lower(trim_ws(c))).alias("_names"))
    data = lines.where((F.col("line_no") != 1) & (text != "")).select(
        "line_id", "file", split(text).alias("_fields"))
    return data.join(settled(headers, "csv-headers"), "file", "left")


def _field(name: str) -> Column:
    """The data field under header ``name`` (NULL when the header lacks it)."""
    return F.get(F.col("_fields"), F.array_position(F.col("_names"), F.lit(name)).cast("int") - 1)


def environment_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of all env_data.csv files."""
    rows = _with_header(files_ending(lines, "env_data.csv"), plain_fields)
    return rows.select(
        "line_id", "file",
        parse_iso_timestamp(trim_ws(_field("readtime")), allow_space=True, unset_clock=False).alias("readtime"),
        decimal_or_null(_field("humidity")).alias("humidity"),
        decimal_or_null(_field("pressure")).alias("pressure"),
        decimal_or_null(_field("temperature")).alias("temperature"),
    )


def machine_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of all machine_data.csv files; text kept as written."""
    rows = _with_header(files_ending(lines, "machine_data.csv"), quoted_fields)
    return rows.select(
        "line_id", "file",
        _field("machine_id").alias("machine_id"),
        decimal_or_null(_field("current")).alias("current"),
        decimal_or_null(_field("current_alert")).alias("current_alert"),
        _field("location").alias("location"),
        _field("name").alias("name"),
        _field("state").alias("state"),
        parse_iso_timestamp(trim_ws(_field("reading_time"))).alias("reading_time"),
        _field("type").alias("type"),
    )


def training_rows(lines: DataFrame, types: tuple[str, ...] = TRAINING_TYPES) -> DataFrame:
    """Labelled rows of the per-type training files.

    Every copy of the header (the file's first line, compared ignoring case)
    and every empty line is dropped wherever it occurs. A kept line has
    exactly five comma-separated fields whose first four are finite decimals:
    current (label), temperature, pressure, humidity; the fifth is ignored.
    """
    files = files_ending(lines, *[f"{t}.csv" for t in types])
    text = strip_cr(F.col("line"))
    headers = files.where(F.col("line_no") == 1).select("file", F.lower(text).alias("_header")).distinct()
    rows = files.select("line_id", "file", text.alias("_text")).join(
        settled(headers, "csv-headers"), "file", "left")
    kept = rows.where((F.col("_text") != "") & ~F.lower("_text").eqNullSafe(F.col("_header")))
    fields = plain_fields(F.col("_text"))
    values = [decimal_or_null(F.get(fields, i)) for i in range(4)]
    typed = kept.select(
        "line_id",
        F.regexp_extract("file", r"([^/]+)\.csv$", 1).alias("type"),
        F.size(fields).alias("_n"),
        *[v.alias(c) for v, c in zip(values, ["current", "temperature", "pressure", "humidity"])],
    )
    ok = (F.col("_n") == 5) & F.col("current").isNotNull() & F.col("temperature").isNotNull() \
        & F.col("pressure").isNotNull() & F.col("humidity").isNotNull()
    return typed.where(ok).drop("_n")
