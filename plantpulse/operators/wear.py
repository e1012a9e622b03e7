"""What the environment adds to a machine's current, and machines that drift from it.

Everything follows from sums per machine and day, taken on differences to the
type's mean values so that they keep their precision: readings are read once, and
no task holds a machine's history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.align import FEATURES
from plantpulse.operators.joins import settled
from plantpulse.operators.model import solve

VALUES = (*FEATURES, "current")
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]


def _sums(total: Callable[[Column], Column], value: Callable[[int], Column]) -> list[Column]:
    return [*(total(value(i)).alias(f"s{i}") for i in range(4)), *(total(value(i) * value(j)).alias(f"p{i}{j}") for i, j in PAIRS)]


SUMS = ["n", *(f"s{i}" for i in range(4)), *(f"p{i}{j}" for i, j in PAIRS)]


def daily_sums(rows: DataFrame) -> DataFrame:
    """Per machine, type and day: n, sums and sums of products of the values, less the type's means (``_m``)."""
    rows = rows.select("machine_id", "type", F.to_date("readtime").alias("day"), *VALUES)
    means = settled(rows.groupBy("type").agg(F.struct(*[F.avg(v).alias(v) for v in VALUES]).alias("_m")), "type-means")
    return settled(rows.join(means, "type").groupBy("machine_id", "type", "day").agg(
        F.count(F.lit(1)).alias("n"), *_sums(F.sum, lambda i: F.col(VALUES[i]) - F.col("_m")[VALUES[i]]), F.first("_m").alias("_m")),
        "machine-days")


def _inside(i: int, j: int) -> Column:
    """Sum of products of the differences to a machine's own means."""
    return F.col(f"p{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")


def _effects(inside: DataFrame) -> DataFrame:
    """Add ``effects``, the least-squares weights of the features; null unless they are unique."""
    named = inside.select("*", *[F.col(f"q{i}{j}").alias(f"g{i}{j}") for i, j in PAIRS if j < 3], *[F.col(f"q{i}3").alias(f"b{i}") for i in range(3)])
    weights = solve(1e-12)
    return named.withColumn("effects", F.when(weights[0].isNotNull(), F.array(*weights))).select(*inside.columns, "effects")


def environment_effects(rows: DataFrame) -> DataFrame:
    """Per type: amperes that each unit of temperature, pressure and humidity adds, differences between machines taken out.

    ``explained`` is the share of the currents' squared differences that the effects account for.
    """
    machines = daily_sums(rows).groupBy("machine_id", "type").agg(*[F.sum(c).alias(c) for c in SUMS])
    inside = machines.groupBy("type").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_machines"),
                                          *[F.sum(_inside(i, j)).alias(f"q{i}{j}") for i, j in PAIRS])
    found = _effects(inside)
    explained = sum((F.col("effects")[i] * F.col(f"q{i}3") for i in range(3)), F.lit(0.0)) / F.nullif(F.col("q33"), F.lit(0.0))
    return found.select("type", "n", "n_machines", *[F.col("effects")[i].alias(f"effect_{f}") for i, f in enumerate(FEATURES)],
                        explained.alias("explained"))


def machine_drift(rows: DataFrame) -> DataFrame:
    """Per machine, type and day: how far its mean current is from what its past and the day's environment explain.

    Effects come from the type's rows of earlier days. ``expected_current`` and
    ``drift`` are null on a machine's first day, and while the effects aren't unique.
    """
    days = daily_sums(rows)
    past = Window.partitionBy("machine_id", "type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("machine_id", "type").orderBy("day")
    running = days.select("machine_id", "type", "day", *[F.sum(c).over(upto).alias(c) for c in SUMS]) \
        .select("machine_id", "type", "day", *[_inside(i, j).alias(f"q{i}{j}") for i, j in PAIRS])
    # What each machine's day adds to the sums of its type.
    added = [(F.col(f"q{i}{j}") - F.coalesce(F.lag(f"q{i}{j}").over(upto), F.lit(0.0))).alias(f"q{i}{j}") for i, j in PAIRS]
    of_type = running.select("type", "day", *added).groupBy("type", "day").agg(*[F.sum(f"q{i}{j}").alias(f"q{i}{j}") for i, j in PAIRS])
    earlier = Window.partitionBy("type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    effects = _effects(of_type.select("type", "day", *[F.sum(f"q{i}{j}").over(earlier).alias(f"q{i}{j}") for i, j in PAIRS])) \
        .select("type", "day", "effects")
    before = [F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_earlier"), *[F.sum(f"s{i}").over(past).alias(f"e{i}") for i in range(4)]]
    both = days.select("*", *before).join(effects, ["type", "day"])
    change = sum((F.col("effects")[i] * (F.col(f"s{i}") / F.col("n") - F.col(f"e{i}") / F.nullif("n_earlier", F.lit(0))) for i in range(3)), F.lit(0.0))
    mean = F.col("s3") / F.col("n") + F.col("_m.current")
    expected = F.col("e3") / F.nullif("n_earlier", F.lit(0)) + F.col("_m.current") + change
    return both.select("machine_id", "type", "day", "n_earlier", F.col("n").alias("n_day"), mean.alias("mean_current"),
                       expected.alias("expected_current"), (mean - expected).alias("drift"))
