"""Keyed tables: the latest row per key, as a primary-key upsert leaves it.

``machine_data`` is keyed by (machine_id, reading_time) and ``env_data`` by
readtime; when several polls share a key, the one fetched last wins, ties
broken by the highest poll id. ``max_by`` over a struct ordering is a
declarative aggregate, so Spark combines map-side before the shuffle and a
hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.decode import accepted_env, accepted_readings

MACHINE_DATA_COLUMNS = [
    "machine_id", "reading_time", "current", "current_alert",
    "location", "name", "state", "type",
]
ENV_DATA_COLUMNS = ["readtime", "pressure", "temperature", "humidity"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``."""
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def machine_data_from_readings(readings: DataFrame, keep_order: bool = False) -> DataFrame:
    """Resolve accepted readings to one row per (machine_id, reading_time).

    With ``keep_order`` the winning poll's fetched_at and poll_id stay in the
    result so later upserts can compare against them.
    """
    values = MACHINE_DATA_COLUMNS[2:] + (["fetched_at", "poll_id"] if keep_order else [])
    return latest_per_key(readings, ["machine_id", "reading_time"], ["fetched_at", "poll_id"], values)


def machine_data(polls: DataFrame, keep_order: bool = False) -> DataFrame:
    """The machine_data table built from raw machine polls."""
    cols = ["poll_id", *MACHINE_DATA_COLUMNS, "fetched_at"]
    return machine_data_from_readings(accepted_readings(polls, cols), keep_order)


def env_data_from_accepted(env: DataFrame, keep_order: bool = False) -> DataFrame:
    """Resolve accepted sensor polls to one row per readtime."""
    values = ENV_DATA_COLUMNS[1:] + (["fetched_at", "poll_id"] if keep_order else [])
    return latest_per_key(env, ["readtime"], ["fetched_at", "poll_id"], values)


def env_data(polls: DataFrame, keep_order: bool = False) -> DataFrame:
    """The env_data table built from raw environment polls."""
    return env_data_from_accepted(accepted_env(polls), keep_order)
