"""Column helpers: timestamp parsing, URL segments, numbers, correlation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import (
    decimal_or_null,
    finite_double,
    last_path_segment,
    parse_iso_timestamp,
    pearson,
)


@pytest.mark.parametrize("text, expected", [
    ("2020-01-01T10:15:42", dt.datetime(2020, 1, 1, 10, 15, 42)),
    ("2020-01-01T10:15:42.123456", dt.datetime(2020, 1, 1, 10, 15, 42, 123456)),
    ("2020-01-01T10:15:42.5", dt.datetime(2020, 1, 1, 10, 15, 42, 500000)),
    ("2020-01-01T10:15:42Z", dt.datetime(2020, 1, 1, 10, 15, 42)),
    ("2020-01-01T10:15:42+01:00", dt.datetime(2020, 1, 1, 9, 15, 42)),
    ("2020-01-01T10:15:42.123-02:00", dt.datetime(2020, 1, 1, 12, 15, 42, 123000)),
    ("junk", None),
    ("", None),
    ("n/a", None),
    ("2020-01-01", None),
    ("2020-01-01 10:15:42", None),
    ("2020-01-01T10:15:42.1234567", None),
    ("0000-00-00T00:00:00", None),
    ("1970-01-01T00:00:00", None),
    (None, None),
])
def test_parse_iso_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_iso_timestamp(F.col("t")).alias("ts")).first().ts
    assert got == expected


def test_parse_allows_space_when_asked(spark):
    df = spark.createDataFrame([("2024-05-06 03:20:00",), ("2024-05-06 03:20:00Z",)], "t string")
    got = [r.ts for r in df.select(parse_iso_timestamp(F.col("t"), allow_space=True).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 5, 6, 3, 20)] * 2


def test_minute_floor_of_parsed_time(spark):
    df = spark.createDataFrame([("2020-01-01T10:15:42.123456",), ("2020-01-01T10:15:42+01:00",)], "t string")
    got = [r.m for r in df.select(F.date_trunc("minute", parse_iso_timestamp(F.col("t"))).alias("m")).collect()]
    assert got == [dt.datetime(2020, 1, 1, 10, 15), dt.datetime(2020, 1, 1, 9, 15)]


@pytest.mark.parametrize("url, expected", [
    ("https://api.example/api/v1/machine/abc", "abc"),
    ("https://api.example/api/v1/machine/abc/", "abc"),
    ("https://api.example/api/v1/machine/abc//", "abc"),
    ("https://api.example/", None),
    ("https://api.example", None),
    ("https://api.example/machine/abc?x=1", "abc"),
    ("machine/xyz", "xyz"),
])
def test_last_path_segment(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(last_path_segment(F.col("u")).alias("m")).first().m == expected


@pytest.mark.parametrize("text, expected", [
    ("12.5", 12.5), ("23", 23.0), ("NaN", None), ('"NaN"', None), ("abc", None),
    (None, None), ("Infinity", None), ("[1]", None),
])
def test_finite_double(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(finite_double(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize("text, expected", [
    ("12.5", 12.5), (" 93 ", 93.0), ("-1.25", -1.25), ("n/a", None), ("", None),
    ("1e3", None), ("NaN", None), (None, None),
])
def test_decimal_or_null(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(decimal_or_null(F.col("t")).alias("v")).first().v == expected


def test_pearson_masks_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    assert df.agg(pearson("x", "y").alias("r")).first().r == pytest.approx(1.0)


def test_pearson_undefined_is_null(spark):
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 5.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert constant.agg(pearson("x", "y").alias("r")).first().r is None
    assert single.agg(pearson("x", "y").alias("r")).first().r is None


def test_pearson_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 0.3 * x + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    assert df.agg(pearson("x", "y").alias("r")).first().r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12)
