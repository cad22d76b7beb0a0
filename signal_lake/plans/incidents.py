"""Incidents: trouble signals of one experiment that follow each other closely.

An experiment may hold most rows and trouble may last for days, so no task sees
an experiment's signals in one piece. They are first counted per millisecond.
Each hour then finds the signals that come long after the one before, and only
one row for each hour carries the last signal and the latest beginning over to
the hours that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signal_lake.plans.reports import BOTTLENECKS, EVIDENCE_COLUMNS, bottleneck_evidence

HOUR_MS = 3_600_000
GAP_MS = 60_000


def incident_windows(df: DataFrame, gap_ms: int = GAP_MS, bin_ms: int = HOUR_MS) -> DataFrame:
    """One row per incident: its span, its evidence for each bottleneck, its pods and its first cause.

    A signal belongs to the incident of the one before it if it comes at most
    ``gap_ms`` later. Rows without an experiment or a time are left out;
    repeated rows count. Of several causes at the start, the lowest rank is
    the first cause.
    """
    timed = df.where("experiment_id is not null and timestamp_ms is not null")
    counted = timed.groupBy("experiment_id", "timestamp_ms", "pod").agg(*bottleneck_evidence())
    signals = counted.where(" + ".join(EVIDENCE_COLUMNS) + " > 0")

    moments = signals.select("experiment_id", "timestamp_ms").distinct().withColumn("bin", F.floor(F.col("timestamp_ms") / bin_ms))
    within = Window.partitionBy("experiment_id", "bin").orderBy("timestamp_ms")
    # One row for each hour with trouble: the last signal of the hour before.
    bins = moments.groupBy("experiment_id", "bin").agg(F.max("timestamp_ms").alias("last"))
    by_bin = Window.partitionBy("experiment_id").orderBy("bin")
    before = bins.select("experiment_id", "bin", F.lag("last").over(by_bin).alias("last_before"))
    previous = F.coalesce(F.lag("timestamp_ms").over(within), F.col("last_before"))
    parted = moments.join(before, ["experiment_id", "bin"]).withColumn("previous", previous)
    begun = F.when(F.col("previous").isNull() | (F.col("timestamp_ms") - F.col("previous") > gap_ms), F.col("timestamp_ms"))
    parted = parted.select("experiment_id", "bin", "timestamp_ms", begun.alias("begun"))
    # And the latest beginning up to the end of the hour before.
    begun_before = parted.groupBy("experiment_id", "bin").agg(F.max("begun").alias("begun")).select(
        "experiment_id", "bin", F.max("begun").over(by_bin.rowsBetween(Window.unboundedPreceding, -1)).alias("begun_before")
    )
    started = F.coalesce(F.max("begun").over(within), F.col("begun_before"))
    placed = parted.join(begun_before, ["experiment_id", "bin"]).select("experiment_id", "timestamp_ms", started.alias("started_ms"))

    at_start = F.col("timestamp_ms") == F.col("started_ms")
    ranks = F.least(*[F.when(at_start & (F.col(c) > 0), rank) for (rank, _, _), c in zip(BOTTLENECKS, EVIDENCE_COLUMNS)])
    totals = [F.sum(c).alias(c) for c in EVIDENCE_COLUMNS]
    # One row for each pod first, so that counting pods needs no set.
    by_pod = signals.join(placed, ["experiment_id", "timestamp_ms"]).groupBy("experiment_id", "started_ms", "pod").agg(
        F.max("timestamp_ms").alias("ended_ms"), *totals, F.min(ranks).alias("rank")
    )
    names = F.array(*[F.lit(name) for _, name, _ in BOTTLENECKS])
    return by_pod.groupBy("experiment_id", "started_ms").agg(
        F.max("ended_ms").alias("ended_ms"), *totals, F.count("pod").alias("pods"), F.element_at(names, F.min("rank")).alias("first_cause")
    )
