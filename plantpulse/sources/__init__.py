"""Readers for the raw telemetry tables and the HTTP polling data source."""

from plantpulse.sources.tables import (
    CATALOG_POLLS_SCHEMA,
    ENV_POLLS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    MACHINE_POLLS_SCHEMA,
    read_table,
    stream_table,
)

__all__ = [
    "CATALOG_POLLS_SCHEMA",
    "ENV_POLLS_SCHEMA",
    "EXPORT_LINES_SCHEMA",
    "MACHINE_POLLS_SCHEMA",
    "read_table",
    "stream_table",
]
