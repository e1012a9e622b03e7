"""Feed-quality reports: lateness, duplicates, failures, percentiles,
distinct counts and attribute spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative rank error of percentile_approx is 1 / accuracy; 10,000 keeps
# every reported value within 0.01% of n ranks of the exact percentile.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def _delay_seconds(fetched_at: str, reading_time: str):
    return (F.unix_micros(F.col(fetched_at)) - F.unix_micros(F.col(reading_time))) / F.lit(1e6)


def late_arrivals(machine_readings: DataFrame, env_accepted: DataFrame,
                  threshold_seconds: float = 300) -> DataFrame:
    """Delivery delay per feed and UTC day of the reading time."""
    machine = machine_readings.select(
        F.lit("machine").alias("feed"), F.to_date("reading_time").alias("day"),
        _delay_seconds("fetched_at", "reading_time").alias("delay"))
    env = env_accepted.select(
        F.lit("environment").alias("feed"), F.to_date("readtime").alias("day"),
        _delay_seconds("fetched_at", "readtime").alias("delay"))
    delay = F.col("delay")
    return machine.unionByName(env).groupBy("feed", "day").agg(
        F.count("*").alias("n_polls"),
        F.count_if(delay > threshold_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay < 0).alias("negative_delays"),
    )


def duplicate_polls(classified: DataFrame) -> DataFrame:
    """Per machine: rows, distinct polls, redelivered copies, accepted polls,
    distinct reading keys and repeated readings.

    Three combining aggregations (poll, reading key, machine); each combines
    map-side, so the hot machine never gathers raw rows in one task.
    """
    per_poll = classified.groupBy("machine_id", "poll_id").agg(
        F.count("*").alias("_rows"),
        F.max(F.col("reason").isNull().cast("int")).alias("_ok"),
        F.max(F.when(F.col("reason").isNull(), F.col("reading_time"))).alias("_rt"),
    )
    per_key = per_poll.groupBy("machine_id", "_rt").agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_polls"), F.sum("_ok").alias("_ok"))
    per_machine = per_key.groupBy("machine_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_polls").alias("n_polls"),
        F.sum("_ok").alias("n_readings"),
        F.count_if(F.col("_rt").isNotNull()).alias("n_keys"),
    )
    return per_machine.select(
        "machine_id", "n_rows", "n_polls",
        (F.col("n_rows") - F.col("n_polls")).alias("n_redelivered"),
        "n_readings", "n_keys",
        (F.col("n_readings") - F.col("n_keys")).alias("n_repeated"),
    )


def failure_rates(classified_distinct: DataFrame) -> DataFrame:
    """Poll failures per machine and UTC hour of fetch, by kind."""
    status = F.col("status")
    failed = F.col("reason").isNotNull()
    return classified_distinct.groupBy(
        "machine_id", F.date_trunc("hour", "fetched_at").alias("hour")
    ).agg(
        F.count("*").alias("n_polls"),
        F.count_if(status.isNull()).alias("n_timeout"),
        F.count_if(status.isNotNull() & (status != 200)).alias("n_http_error"),
        F.count_if((status == 200) & failed).alias("n_rejected"),
    ).withColumn(
        "failure_rate",
        (F.col("n_timeout") + F.col("n_http_error") + F.col("n_rejected")) / F.col("n_polls"),
    )


def latency_percentiles(readings: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 of delivery delay (seconds) per machine."""
    delay = _delay_seconds("fetched_at", "reading_time")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return readings.groupBy("machine_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "machine_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def current_percentiles(typed_running: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of current per machine type."""
    q = F.percentile_approx("current", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return typed_running.groupBy("type").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def distinct_per_day(readings: DataFrame) -> DataFrame:
    """Exact distinct polls and approximate distinct readings and machines per day."""
    key = F.struct("machine_id", "reading_time")
    return readings.groupBy(F.to_date("reading_time").alias("day")).agg(
        F.count("*").alias("n_polls"),
        F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_readings"),
        F.approx_count_distinct("machine_id", DISTINCT_RSD).alias("approx_machines"),
    )


def attribute_variants(readings: DataFrame) -> DataFrame:
    """Each machine's raw spellings of type, state, name and location."""
    attrs = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
        for a in ("type", "state", "name", "location")
    ])
    exploded = readings.select("machine_id", "reading_time", F.inline(attrs))
    return exploded.groupBy("machine_id", "attribute", "value").agg(
        F.count("*").alias("n"),
        F.min("reading_time").alias("first_seen"),
        F.max("reading_time").alias("last_seen"),
    )

