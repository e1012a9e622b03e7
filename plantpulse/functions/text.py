"""String helpers: URL segments and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_path_segment(url: Column) -> Column:
    """Last non-empty path segment of a URL (the machine id), NULL if none.

    Scheme and host are removed first, so ``https://host/`` has no segment;
    query strings and fragments are ignored; trailing slashes are skipped.
    """
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    return F.nullif(F.regexp_extract(path, r"([^/]+)/*$", 1), F.lit(""))


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
