"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from plantpulse.functions.numbers import decimal_or_null, finite_double
from plantpulse.functions.stats import pearson
from plantpulse.functions.text import last_path_segment, trim_ws
from plantpulse.functions.timeparse import epoch_seconds, parse_iso_timestamp, tick_of

__all__ = [
    "decimal_or_null",
    "epoch_seconds",
    "finite_double",
    "last_path_segment",
    "parse_iso_timestamp",
    "pearson",
    "tick_of",
    "trim_ws",
]
