"""Aggregate expressions for statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation with population moments over complete pairs.

    Both columns are masked to rows where both are non-null. The result is
    NULL when there are fewer than two such rows or either column is
    constant over them (``F.corr`` raises a division error there under ANSI
    mode). Constancy is decided exactly with min = max: merged floating
    moments of a constant column can leave a tiny non-zero variance. Uses
    Spark's mergeable central-moment aggregates, so it runs as a map-side
    partial aggregation.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    denominator = F.stddev_pop(xm) * F.stddev_pop(ym)
    varies = (F.min(xm) < F.max(xm)) & (F.min(ym) < F.max(ym))
    return F.when(
        (F.count(xm) >= 2) & varies & (denominator > 0),
        F.try_divide(F.covar_pop(xm, ym), denominator),
    )
