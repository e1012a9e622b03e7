"""Compare exported lines with the tables that they were exported from."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["n_unreadable", "n_missing", "n_equal", "n_different"]


def compare(lines: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Counts per file of lines that can't be looked up, aren't stored, agree in all columns, or differ.

    ``lines`` has the column ``file`` and those of ``stored``. Empty text counts as null, and null agrees with null.
    """
    texts = {f.name for f in stored.schema if f.dataType.simpleString() == "string"}

    def plain(name: str) -> Column:
        return F.nullif(F.col(name), F.lit("")) if name in texts else F.col(name)

    rows = lines.select("file", *[plain(c).alias(c) for c in stored.columns])
    table = stored.select(*[plain(c).alias(f"stored_{c}") for c in stored.columns], F.lit(True).alias("found"))
    both = rows.join(table, functools.reduce(operator.and_, (F.col(k) == F.col(f"stored_{k}") for k in key)), "left")
    unreadable = functools.reduce(operator.or_, (F.col(k).isNull() for k in key))
    equal = functools.reduce(operator.and_, (F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in stored.columns))
    outcome = F.when(unreadable, COUNTS[0]).when(F.col("found").isNull(), COUNTS[1]).when(equal, COUNTS[2]).otherwise(COUNTS[3])
    return both.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"), *[F.count_if(outcome == c).alias(c) for c in COUNTS])
