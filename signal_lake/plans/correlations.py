"""Time correlation between kills, CPU samples and connectivity losses.

These answer "what happened around each subprocess kill" with the temporal
joins of ``signal_lake.operators.temporal``, keyed by experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.operators.temporal import asof_join, interval_join, tolerance_join
from signal_lake.plans.reports import CONNECTIVITY_LOST, SUBPROCESS_KILL, is_cpu_metric


def kills(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_type") == SUBPROCESS_KILL)


def cpu_samples(df: DataFrame) -> DataFrame:
    return df.filter(is_cpu_metric())


def kills_with_cpu_window(df: DataFrame, before_ms: int = 5_000, after_ms: int = 0) -> DataFrame:
    """Every CPU sample of a kill's experiment in ``[kill - before, kill + after]``."""
    left = kills(df).select("experiment_id", F.col("timestamp_ms").alias("kill_ms"), "pod")
    right = cpu_samples(df).select("experiment_id", F.col("timestamp_ms").alias("cpu_ms"), "metric_name", "metric_value")
    pairs = interval_join(left, right, "kill_ms", "cpu_ms", before_ms, after_ms, ["experiment_id"])
    return pairs.select(
        "experiment_id", "kill_ms", "pod", "cpu_ms", "metric_name", "metric_value",
        (F.col("cpu_ms") - F.col("kill_ms")).alias("gap_ms"),
    )


def kills_near_connectivity_loss(df: DataFrame, tolerance_ms: int = 10_000) -> DataFrame:
    """Every kill and connectivity loss of the same experiment within the tolerance, with the signed gap."""
    left = kills(df).select("experiment_id", F.col("timestamp_ms").alias("kill_ms"))
    right = df.filter(F.col("event_type") == CONNECTIVITY_LOST).select(
        "experiment_id", F.col("timestamp_ms").alias("lost_ms")
    )
    pairs = tolerance_join(left, right, "kill_ms", "lost_ms", tolerance_ms, ["experiment_id"])
    return pairs.select("experiment_id", "kill_ms", "lost_ms", (F.col("lost_ms") - F.col("kill_ms")).alias("gap_ms"))


def nearest_cpu_to_kills(df: DataFrame, tolerance_ms: int = 60_000) -> DataFrame:
    """For each kill, the nearest CPU sample of its experiment within the tolerance; earlier wins ties."""
    left = kills(df).select("experiment_id", F.col("timestamp_ms").alias("kill_ms"), "pod")
    right = cpu_samples(df).select("experiment_id", F.col("timestamp_ms").alias("cpu_ms"), "metric_value")
    matched = asof_join(left, right, "kill_ms", "cpu_ms", tolerance_ms, ["experiment_id"], "nearest")
    return matched.select(
        "experiment_id", "kill_ms", "pod", "cpu_ms", (F.col("cpu_ms") - F.col("kill_ms")).alias("gap_ms"), "metric_value"
    )


def cpu_before_kills(df: DataFrame, before_ms: int = 5_000, threshold: float = 0.8) -> DataFrame:
    """Per experiment: kills, and kills preceded by CPU saturation within ``before_ms``.

    A kill is saturated when the latest saturated CPU sample at or before it is
    at most ``before_ms`` earlier: a backward as-of join, so no pairs are
    built. Kills are first counted per (experiment, time), and copies count
    separately; kills without a time count but are never saturated.
    """
    kill_times = (
        kills(df)
        .filter(F.col("experiment_id").isNotNull())
        .groupBy("experiment_id", F.col("timestamp_ms").alias("kill_ms"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    hot = cpu_samples(df).filter(F.col("metric_value") > threshold).select(
        "experiment_id", F.col("timestamp_ms").alias("cpu_ms")
    )
    saturated = asof_join(
        kill_times.select("experiment_id", "kill_ms"), hot, "kill_ms", "cpu_ms", before_ms, ["experiment_id"], "backward"
    ).select("experiment_id", "kill_ms", F.lit(True).alias("_sat"))
    flagged = kill_times.join(saturated, ["experiment_id", "kill_ms"], "left")
    out = flagged.groupBy("experiment_id").agg(
        F.sum("copies").cast("long").alias("kills"),
        F.coalesce(F.sum(F.when(F.col("_sat"), F.col("copies"))), F.lit(0)).cast("long").alias("saturated_kills"),
    )
    return out.select("experiment_id", "kills", "saturated_kills",
                      F.try_divide(F.col("saturated_kills").cast("double"), F.col("kills")).alias("saturated_share"))
