"""Strict ISO-8601 parsing and tick arithmetic.

Machine and sensor clocks send reading times as text. Only complete
date-times are accepted: ``YYYY-MM-DDTHH:MM:SS`` with 0 to 6 fraction digits
and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset; text without a zone is
UTC (the session time zone). Everything else (empty text, ``n/a``, a bare
date, zero dates) becomes NULL. A plain CAST would also accept bare dates or
years, so a regular expression gates the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: date 'T' time, optional .f to .ffffff, optional Z or +-HH:MM.
ISO_DATETIME_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
# The same, also allowing a space between date and time (sensor and CSV text).
ISO_DATETIME_T_OR_SPACE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(text: Column, allow_space: bool = False, unset_clock: bool = True) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, NULL when it is not one.

    Placeholder "zero dates" sent by machines with an unset clock
    (``0000-00-00T00:00:00`` and the Unix epoch ``1970-01-01T00:00:00``)
    are treated as missing readings, not as real times. Where no machine's clock
    is involved, ``unset_clock=False`` keeps the epoch.
    """
    pattern = ISO_DATETIME_T_OR_SPACE if allow_space else ISO_DATETIME_T
    parsed = F.when(text.rlike(pattern), text.try_cast("timestamp"))
    return F.nullif(parsed, F.timestamp_micros(F.lit(0))) if unset_clock else parsed


def epoch_seconds(ts: Column) -> Column:
    """Timestamp as fractional epoch seconds (double)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def tick_of(ts: Column, slide_micros: int) -> Column:
    """Index of the slide interval holding ``ts``: floor(epoch micros / slide),
    in exact integer arithmetic."""
    return floor_div(F.unix_micros(ts), slide_micros)
