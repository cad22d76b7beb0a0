"""The experiment reports and the two Gold aggregates.

Each report is a function from the canonical signal DataFrame to a DataFrame.
Experiment IDs are passed as literals, never pasted into SQL text, so IDs
with quotes or dots are safe. Matching is exact: ``'soak-gw-baseline '``
with a trailing blank is another experiment.

Sorts put NULLs last, as the reports always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signal_lake.operators.ranking import value_places
from signal_lake.operators.running import join_equal
from signal_lake.schema import COLUMN_NAMES

DEFAULT_EXPERIMENT = "soak-gw-baseline"

# Event types the reports name.
POLL_TICK = "POLL_TICK"
BURST_COMPLETE = "BURST_COMPLETE"
PHASE_COMPLETE = "PHASE_COMPLETE"
SUBPROCESS_KILL = "subprocess_kill"
CONNECTIVITY_LOST = "connectivity_lost"
CONNECTIVITY_RESUMED = "connectivity_resumed"
DROPPED = "DROPPED"

# The five bottleneck causes in rank order, with the advice shown for each.
BOTTLENECKS = [
    (1, "CPU_SATURATION", "Gateway CPU runs above 80%: give the gateway more CPU or more replicas"),
    (2, "SUBPROCESS_KILLS", "Helper processes are being killed, usually for lack of CPU: raise CPU limits"),
    (3, "CONNECTIVITY_CYCLING", "The gateway link keeps dropping and returning: check the network path to the secrets service"),
    (4, "NETWORK_DROPS", "Flows are dropped: review the network policies between pods and the gateway"),
    (5, "POD_RESTARTS", "Pods restart while secrets are injected: check init container limits and probes"),
]


def for_experiment(df: DataFrame, experiment: str) -> DataFrame:
    """Rows whose ``experiment_id`` equals ``experiment`` exactly."""
    return df.filter(F.col("experiment_id") == F.lit(experiment))


def secs(ms: Column) -> Column:
    """Milliseconds as seconds, a double."""
    return ms.cast("double") / F.lit(1000.0)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_cpu_metric(df_prefix: str = "") -> Column:
    """A metric sample whose name contains lower-case ``cpu`` (case-sensitive)."""
    return (F.col(f"{df_prefix}signal_type") == "metric") & F.col(f"{df_prefix}metric_name").contains("cpu")


def timeline_order() -> list[Column]:
    """Timeline order: timestamp text, then epoch ms, then every other column, NULLs last.

    Text compares by code point; false sorts before true and NaN after every number.
    """
    rest = [c for c in COLUMN_NAMES if c not in ("timestamp", "timestamp_ms")]
    return [F.col(c).asc_nulls_last() for c in ["timestamp", "timestamp_ms", *rest]]


def timeline(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT, limit: int = 500, offset: int = 0) -> DataFrame:
    """The earliest rows of one experiment, all signal kinds together.

    Returns ``position`` (1 for the first row of the whole timeline) and all
    canonical columns. The sort is a bounded top-k (``offset + limit`` rows),
    so the numbering window runs over at most that many rows.
    """
    ordered = for_experiment(df.select(*COLUMN_NAMES), experiment).orderBy(*timeline_order())
    page = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    w = Window.orderBy(*timeline_order())
    return page.select(
        (F.row_number().over(w) + F.lit(offset)).cast("long").alias("position"), *COLUMN_NAMES
    )


def burst_summaries(df: DataFrame) -> DataFrame:
    """Peak pod counts, injection rate, duration, kills and drops per experiment and scenario."""
    kept = df.filter(F.col("event_type").isin(POLL_TICK, BURST_COMPLETE, SUBPROCESS_KILL) | (F.col("signal_type") == "flow"))
    return kept.groupBy("experiment_id", "scenario").agg(
        F.max("running").alias("max_running"),
        F.max("injected").alias("max_injected"),
        F.max("injection_rate_pct").alias("injection_rate_pct"),
        F.max("elapsed_ms").alias("duration_ms"),
        F.max("peak_running").alias("peak_running"),
        F.count_if(F.col("event_type") == SUBPROCESS_KILL).alias("kill_count"),
        F.count_if(F.col("verdict") == DROPPED).alias("drop_count"),
    )


def burst_summary(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The burst summaries of one experiment, by scenario."""
    return burst_summaries(for_experiment(df, experiment)).drop("experiment_id").orderBy(F.col("scenario").asc_nulls_last())


def experiment_diff(
    df: DataFrame, a: str = DEFAULT_EXPERIMENT, b: str = DEFAULT_EXPERIMENT + " "
) -> DataFrame:
    """Scenario-by-scenario comparison of two experiments' completed bursts.

    Full outer join on scenario (NULL scenarios never match); nothing is
    deduplicated, so m and n completions of a scenario give m x n rows.
    ``BETTER`` when b's rate beats a's by more than 1 point, ``WORSE`` when it
    trails by more than 1, else ``SAME`` (also for a NULL rate or a missing side).
    """
    done = df.filter(F.col("event_type") == BURST_COMPLETE)
    side_a = for_experiment(done, a).select(
        F.col("scenario").alias("a_scenario"),
        F.col("injection_rate_pct").alias("a_rate"),
        F.col("elapsed_ms").alias("a_ms"),
    )
    side_b = for_experiment(done, b).select(
        F.col("scenario").alias("b_scenario"),
        F.col("injection_rate_pct").alias("b_rate"),
        F.col("elapsed_ms").alias("b_ms"),
    )
    joined = side_a.join(side_b, F.col("a_scenario") == F.col("b_scenario"), "full")
    a_rate, b_rate = F.col("a_rate"), F.col("b_rate")
    return joined.select(
        F.coalesce("a_scenario", "b_scenario").alias("scenario"),
        a_rate,
        b_rate,
        (b_rate - a_rate).alias("rate_delta"),
        F.col("a_ms"),
        F.col("b_ms"),
        (F.col("b_ms") - F.col("a_ms")).alias("ms_delta"),
        F.when(b_rate > a_rate + 1, "BETTER").when(b_rate < a_rate - 1, "WORSE").otherwise("SAME").alias("verdict"),
    ).orderBy(F.col("scenario").asc_nulls_last())


def bottleneck_evidence() -> list[Column]:
    """The five evidence measures as aggregate expressions, in rank order."""
    return [
        F.count_if(is_cpu_metric() & (F.col("metric_value") > 0.8)).alias("high_cpu"),
        F.count_if(F.col("event_type") == SUBPROCESS_KILL).alias("kills"),
        F.count_if(F.col("event_type").isin(CONNECTIVITY_LOST, CONNECTIVITY_RESUMED)).alias("connectivity"),
        F.count_if((F.col("signal_type") == "flow") & (F.col("verdict") == DROPPED)).alias("drops"),
        F.coalesce(F.sum(F.when(F.col("restart_count") > 0, F.col("restart_count"))), F.lit(0))
        .cast("long")
        .alias("restarts"),
    ]


EVIDENCE_COLUMNS = ["high_cpu", "kills", "connectivity", "drops", "restarts"]


def bottleneck_ranks(df: DataFrame) -> DataFrame:
    """Up to five fixed causes per experiment with their evidence counts, in one scan and one aggregate.

    Ranks are constants: they do not depend on the evidence and are never
    renumbered; causes without evidence are left out.
    """
    totals = df.groupBy("experiment_id").agg(*bottleneck_evidence())
    stacked = ", ".join(f"{rank}L, '{name}', {col}, '{advice}'" for (rank, name, advice), col in zip(BOTTLENECKS, EVIDENCE_COLUMNS))
    return totals.selectExpr("experiment_id", f"stack(5, {stacked}) AS (rank, bottleneck, evidence, recommendation)").filter(F.col("evidence") > 0)


def bottleneck_rank(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The causes found in one experiment, by rank."""
    return bottleneck_ranks(for_experiment(df, experiment)).drop("experiment_id").orderBy("rank")


def top_bottleneck() -> Column:
    """Name of the lowest-ranked cause with evidence, NULL when there is none."""
    expr = None
    for (_, name, _), col in reversed(list(zip(BOTTLENECKS, EVIDENCE_COLUMNS))):
        expr = F.when(F.col(col) > 0, F.lit(name)) if expr is None else F.when(F.col(col) > 0, F.lit(name)).otherwise(expr)
    return expr


def completed_phases(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_type") == PHASE_COMPLETE)


def phase_columns() -> list[Column | str]:
    return ["scenario", "event_type", F.col("elapsed_ms").alias("duration_ms")]


def phase_breakdown(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every completed phase of one experiment, in scenario and time order."""
    ordered = completed_phases(for_experiment(df, experiment)).orderBy(F.col("scenario").asc_nulls_last(), F.col("timestamp_ms").asc_nulls_last())
    return ordered.select(*phase_columns())


FLOW_KEYS = ["src_pod", "dst_pod", "protocol", "verdict", "l7_type", "akeyless_flow"]


def flow_summary(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT, limit: int = 50) -> DataFrame:
    """The busiest flow groups of one experiment.

    Groups use the raw values; labels are applied afterwards, so a NULL pod
    and a pod named ``external`` look alike, and a false and a NULL flag stay
    two groups. Ties at the limit go by the raw keys, NULLs last.
    """
    return flow_groups(for_experiment(df, experiment)).orderBy(*flow_order()).limit(limit).select(*flow_columns())


def flow_groups(df: DataFrame) -> DataFrame:
    """Flows counted per experiment and raw keys."""
    return df.filter(F.col("signal_type") == "flow").groupBy("experiment_id", *FLOW_KEYS).agg(F.count(F.lit(1)).alias("flow_count"))


def flow_order() -> list[Column]:
    return [F.col("flow_count").desc(), *[F.col(k).asc_nulls_last() for k in FLOW_KEYS]]


def flow_columns() -> list[Column | str]:
    return [
        F.coalesce("src_pod", F.lit("external")).alias("source"),
        F.coalesce("dst_pod", F.lit("external")).alias("destination"),
        "protocol",
        "verdict",
        "l7_type",
        "flow_count",
        F.when(F.col("akeyless_flow"), "AKEYLESS").otherwise("").alias("akeyless"),
    ]


def predicted_bursts(df: DataFrame) -> DataFrame:
    """Predicted against actual throughput and time for completed bursts with a prediction, all experiments together.

    ``gw_provision_verdict`` compares the predicted gateway count with
    ``burst_replicas``, the burst's pod count, as the report always has;
    a NULL ``burst_replicas`` gives ``MATCHED``.
    """
    kept = df.filter((F.col("event_type") == BURST_COMPLETE) & F.col("predicted_gw_replicas").isNotNull())
    s = secs(F.col("elapsed_ms"))
    pred, reps = F.col("predicted_gw_replicas"), F.col("burst_replicas")
    return kept.select(
        "experiment_id",
        "scenario",
        "predicted_gw_replicas",
        ratio(reps, s).alias("actual_throughput"),
        "predicted_throughput",
        "predicted_min_secs",
        s.alias("actual_secs"),
        F.col("prediction_verdict").alias("verdict"),
        F.col("prediction_error_pct").alias("error_pct"),
        F.col("prediction_formula").alias("formula"),
        F.when(pred > reps, "OVER_PROVISIONED").when(pred < reps, "UNDER_PROVISIONED").otherwise("MATCHED").alias(
            "gw_provision_verdict"
        ),
    )


def prediction_accuracy(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The predicted bursts of one experiment, by scenario."""
    return predicted_bursts(for_experiment(df, experiment)).drop("experiment_id").orderBy(F.col("scenario").asc_nulls_last())


def config_comparison(df: DataFrame) -> DataFrame:
    """Every recorded run, ranked by duration among runs that requested as many pods.

    Partial runs are ranked by requested pods too, so a run that started half
    its pods can rank first.
    """
    runs = df.filter(F.col("signal_type") == "experiment_result")
    places = value_places(runs, ["pods_requested"], "elapsed_ms").select("pods_requested", "elapsed_ms", "below")
    duration = secs(F.col("elapsed_ms"))
    return (
        join_equal(runs, places, ["pods_requested", "elapsed_ms"]).select(
            "experiment_id",
            "scenario",
            F.col("gateway_replicas").alias("gw"),
            F.col("webhook_replicas").alias("wh"),
            "pods_requested",
            F.col("running").alias("pods_running"),
            F.col("elapsed_ms").alias("duration_ms"),
            "injection_rate",
            "init_containers",
            duration.alias("duration_secs"),
            ratio(F.col("pods_requested"), duration).alias("pods_per_sec"),
            (F.col("below") + 1).alias("speed_rank"),
        )
        .orderBy(F.col("pods_requested").asc_nulls_last(), F.col("speed_rank").asc_nulls_last())
    )


def scaling_formulas(df: DataFrame) -> DataFrame:
    """Capacity ratios of successful runs (``injection_rate`` of 99 or more)."""
    runs = df.filter((F.col("signal_type") == "experiment_result") & (F.col("injection_rate") >= 99))
    gw, wh, pods, ms = F.col("gateway_replicas"), F.col("webhook_replicas"), F.col("pods_requested"), F.col("elapsed_ms")
    return (
        runs.select(
            "experiment_id",
            "scenario",
            gw.alias("gw"),
            wh.alias("wh"),
            pods.alias("pods"),
            ms.alias("duration_ms"),
            ratio(pods, gw).alias("pods_per_gw"),
            ratio(pods, secs(ms)).alias("pods_per_sec"),
            ratio(gw, wh).alias("gw_wh_ratio"),
        )
        .orderBy(F.col("pods").asc_nulls_last(), F.col("gw").asc_nulls_last())
    )


def gold_experiment_summaries(df: DataFrame) -> DataFrame:
    """Gold: peaks, duration and event count per experiment and scenario (rows with an event type)."""
    return (
        df.filter(F.col("event_type").isNotNull())
        .groupBy("experiment_id", "scenario")
        .agg(
            F.max("running").alias("max_running"),
            F.max("injected").alias("max_injected"),
            F.max("elapsed_ms").alias("duration_ms"),
            F.max("peak_running").alias("peak_running"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def gold_phase_timings(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Gold: every completed phase of all experiments with its duration and time text."""
    out = df.filter(F.col("event_type") == PHASE_COMPLETE).select(
        "experiment_id", "scenario", "event_type", F.col("elapsed_ms").alias("duration_ms"), "timestamp"
    )
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in ("experiment_id", "scenario", "timestamp")])
    return out


REPORTS = {
    "burst_summary": burst_summary,
    "experiment_diff": experiment_diff,
    "bottleneck_rank": bottleneck_rank,
    "phase_breakdown": phase_breakdown,
    "flow_summary": flow_summary,
    "prediction_accuracy": prediction_accuracy,
    "config_comparison": config_comparison,
    "scaling_formulas": scaling_formulas,
}
