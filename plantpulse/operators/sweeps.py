"""Polling sweeps: the machines that each has to visit, and those it missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.catalog import DEFAULT_API_ROOT, catalog_members, good_fetches
from plantpulse.operators.joins import shuffled
from plantpulse.operators.sequence import nearest_value


def poll_lists(catalog_polls: DataFrame, sweep_pollers: DataFrame, root: str = DEFAULT_API_ROOT) -> DataFrame:
    """One row per sweep and machine on the list that the sweep works from.

    That is the sweep's own list or, if its fetch failed, the poller's last good
    one, however old. Sweeps without a known poller count as those of one more
    poller. A machine listed twice keeps its first URL.
    """
    good = good_fetches(catalog_polls).select("sweep_id", F.lit(True).alias("_good"))
    sweeps = (catalog_polls.select("sweep_id", "fetched_at").join(shuffled(good), "sweep_id", "left")
              .join(shuffled(sweep_pollers.select("sweep_id", "poller_id")), "sweep_id", "left")
              .withColumn("_poller", F.coalesce(F.col("poller_id").cast("string"), F.lit(""))))
    used = nearest_value(sweeps, "_list", F.when(F.col("_good"), F.struct("fetched_at", "sweep_id")), ["_poller"],
                         ["fetched_at", "sweep_id"], F.date_trunc("hour", "fetched_at"))
    members = catalog_members(catalog_polls, root).groupBy(F.col("sweep_id").alias("list_sweep_id"), "machine_id").agg(
        F.min_by("url", "position").alias("url"))
    return used.withColumn("list_sweep_id", F.col("_list.sweep_id")).join(shuffled(members), "list_sweep_id").select(
        "sweep_id", "machine_id", "poller_id", "url", "list_sweep_id",
        (F.col("list_sweep_id") != F.col("sweep_id")).alias("is_old"))


def coverage(polls: DataFrame, lists: DataFrame, catalog_polls: DataFrame, sweep_pollers: DataFrame) -> DataFrame:
    """Per sweep: machines listed, polled, read, missed, and polled without being listed.

    ``polls`` are classified machine polls (machine_id, sweep_id, reason).
    Machines that are also polled outside sweeps have a poller of their own and
    don't count.
    """
    no, yes = F.lit(False), F.lit(True)
    facts = (polls.where(F.col("sweep_id").isNotNull())
             .select("sweep_id", "machine_id", no.alias("listed"), yes.alias("polled"), F.col("reason").isNull().alias("read"))
             .unionByName(lists.select("sweep_id", "machine_id", yes.alias("listed"), no.alias("polled"), no.alias("read")))
             .unionByName(catalog_polls.select("sweep_id", F.lit(None).cast("string").alias("machine_id"),
                                               no.alias("listed"), no.alias("polled"), no.alias("read"))))
    visits = facts.groupBy("sweep_id", "machine_id").agg(*[F.max(c).alias(c) for c in ("listed", "polled", "read")])
    own = polls.where(F.col("sweep_id").isNull() & F.col("machine_id").isNotNull()).select("machine_id").distinct()
    counted = visits.join(own.withColumn("_own", yes), "machine_id", "left").withColumn(
        "_counts", F.col("machine_id").isNotNull() & F.col("_own").isNull())
    counts = counted.groupBy("sweep_id").agg(
        F.count_if(F.col("_counts") & F.col("listed")).alias("n_listed"),
        F.count_if(F.col("_counts") & F.col("listed") & F.col("polled")).alias("n_polled"),
        F.count_if(F.col("_counts") & F.col("listed") & F.col("read")).alias("n_read"),
        F.count_if(F.col("_counts") & ~F.col("listed")).alias("n_unlisted"))
    return counts.join(shuffled(sweep_pollers.select("sweep_id", "poller_id")), "sweep_id", "left").select(
        "sweep_id", "poller_id", "n_listed", "n_polled", "n_read",
        (F.col("n_listed") - F.col("n_polled")).alias("n_missed"), "n_unlisted")
