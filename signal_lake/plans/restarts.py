"""Pod restarts over time, with what the experiment was doing at each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.operators.running import join_equal, running
from signal_lake.plans.reports import POLL_TICK
from signal_lake.session import checkpoint_root

HOUR_MS = 3_600_000


def pod_restart_timeline(df: DataFrame, bin_ms: int = HOUR_MS) -> DataFrame:
    """Every report of restarts with the pod's total so far and the scenario that ran then.

    A report that names no scenario takes that of the experiment's latest poll
    tick at or before it, however long ago that was. Of several ticks at
    that time, the smallest scenario name counts. Reports at the same time share
    their total, and repeated reports count. Totals and scenarios are carried from hour
    to hour, so that no task sees a whole pod or experiment. The signals are read
    once, for a checkpoint of the few rows that matter.
    """
    checkpoint_root(df.sparkSession)
    restarted = F.coalesce((F.col("restart_count") > 0) & F.col("pod").isNotNull(), F.lit(False))
    ticked = F.coalesce((F.col("event_type") == POLL_TICK) & F.col("experiment_id").isNotNull() & F.col("scenario").isNotNull(), F.lit(False))
    columns = ["experiment_id", "pod", "timestamp_ms", "restart_count", "scenario"]
    seen = df.where("timestamp_ms is not null").where(restarted | ticked)
    seen = seen.select(*columns, restarted.alias("restarted"), ticked.alias("ticked")).checkpoint()
    reported = seen.where("restarted").select(*columns)
    hour, by_time = F.floor(F.col("timestamp_ms") / bin_ms), [F.col("timestamp_ms")]
    moment = ["experiment_id", "pod", "timestamp_ms"]
    restarts = reported.groupBy(*moment).agg(F.sum("restart_count").alias("restarts"))
    totals = running(restarts, ["experiment_id", "pod"], by_time, hour, {"restarts_so_far": ("sum", "restarts")})

    # One row for each time: the scenario that ticked, if any, and whether a restart asks for it.
    moments = (
        seen.where("ticked").select("experiment_id", "timestamp_ms", "scenario", F.lit(False).alias("asked"))
        .unionByName(restarts.select("experiment_id", "timestamp_ms", F.lit(None).cast("string").alias("scenario"), F.lit(True).alias("asked")))
        .groupBy("experiment_id", "timestamp_ms").agg(F.min("scenario").alias("scenario"), F.max("asked").alias("asked"))
        .withColumn("tick", F.when(F.col("scenario").isNotNull(), F.struct("timestamp_ms", "scenario")))
    )
    latest = running(moments, ["experiment_id"], by_time, hour, {"latest": ("max", "tick")}).where("asked").select(
        "experiment_id", "timestamp_ms", F.col("latest.scenario").alias("running_scenario")
    )
    told = join_equal(totals.select(*moment, "restarts_so_far"), latest, ["experiment_id", "timestamp_ms"])
    return join_equal(reported, told, moment).select(
        *moment, "restart_count", "restarts_so_far", F.coalesce("scenario", "running_scenario").alias("scenario")
    )
