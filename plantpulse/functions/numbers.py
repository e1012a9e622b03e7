"""Number parsing for JSON fields and CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction). No exponent, no NaN/Infinity words.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


# The same with an optional exponent, as JSON numbers have it.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite_double(text: Column) -> Column:
    """Text of a JSON number or quoted number as a finite double, else NULL.

    ``from_json`` with string fields hands over numbers as their literal text,
    quoted numbers without quotes, and a bare NaN token as the quoted text
    ``"NaN"``. Anything else is NULL, also what a cast would take for a number
    (``12.5f``, ``0x1p3``), and so are numbers too large for a double.
    """
    value = F.when(F.trim(text).rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def decimal_or_null(text: Column) -> Column:
    """Trimmed CSV text as a double when it is a plain decimal, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
