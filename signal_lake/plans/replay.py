"""Replaying the request log: would each logged report request return as many rows today?

Re-running requests one by one would be a loop on the driver. Instead, the
row count every report would return is computed for every experiment at
once, with a few aggregates over the signal table, and joined to the log.
The counts follow the reports' own rules (``timeline`` stops at 500 rows,
``flows`` at 50 groups). ``compare`` takes two experiments, so its rows are
counted for each distinct pair that was requested. Ad-hoc ``query`` requests
are not report requests and are listed without a replayed count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.plans.reports import (
    BURST_COMPLETE,
    PHASE_COMPLETE,
    POLL_TICK,
    SUBPROCESS_KILL,
    FLOW_KEYS,
    bottleneck_evidence,
)

TIMELINE_LIMIT = 500
FLOW_LIMIT = 50


REPORT_TOOLS = ["timeline", "burst_summary", "compare", "bottlenecks", "phases", "flows", "predict", "configs", "scaling"]


def report_row_counts(events: DataFrame) -> DataFrame:
    """Rows each per-experiment report returns, per experiment: ``(experiment_id, tool, rows)``.

    ``compare`` is that of the experiment with itself; ``compare_row_counts`` has other pairs.
    """
    et, st = F.col("event_type"), F.col("signal_type")
    burst_kept = et.isin(POLL_TICK, BURST_COMPLETE, SUBPROCESS_KILL) | (st == "flow")
    per_exp = events.groupBy("experiment_id").agg(
        F.least(F.count(F.lit(1)), F.lit(TIMELINE_LIMIT)).alias("timeline"),
        F.count_if(et == PHASE_COMPLETE).alias("phases"),
        F.count_if((et == BURST_COMPLETE) & F.col("predicted_gw_replicas").isNotNull()).alias("predict"),
        *bottleneck_evidence(),
    )
    bottlenecks = sum((F.col(c) > 0).cast("long") for c in ["high_cpu", "kills", "connectivity", "drops", "restarts"])
    per_exp = per_exp.select("experiment_id", "timeline", "phases", "predict", bottlenecks.alias("bottlenecks"))

    scenarios = (
        events.filter(burst_kept).groupBy("experiment_id", "scenario").agg(F.lit(1).alias("_g"))
        .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("burst_summary"))
    )
    completions = events.filter(et == BURST_COMPLETE).groupBy("experiment_id", "scenario").agg(F.count(F.lit(1)).alias("_m"))
    # A self-comparison pairs m completions of a scenario m x m times; NULL scenarios never match,
    # so each appears once from either side.
    compare = completions.groupBy("experiment_id").agg(
        F.sum(F.when(F.col("scenario").isNotNull(), F.col("_m") * F.col("_m")).otherwise(2 * F.col("_m"))).alias("compare")
    )
    flows = (
        events.filter(st == "flow").groupBy("experiment_id", *FLOW_KEYS).agg(F.lit(1).alias("_g"))
        .groupBy("experiment_id").agg(F.least(F.count(F.lit(1)), F.lit(FLOW_LIMIT)).alias("flows"))
    )
    wide = (
        per_exp.join(scenarios, "experiment_id", "left")
        .join(compare, "experiment_id", "left")
        .join(flows, "experiment_id", "left")
    )
    tools = ["timeline", "burst_summary", "compare", "bottlenecks", "phases", "flows", "predict"]
    pairs = ", ".join(f"'{t}', CAST(coalesce({t}, 0) AS BIGINT)" for t in tools)
    return wide.selectExpr("experiment_id", f"stack({len(tools)}, {pairs}) AS (tool, rows)")


def global_row_counts(events: DataFrame) -> DataFrame:
    """Rows of the reports without an argument: ``(tool, rows)``."""
    runs = events.filter(F.col("signal_type") == "experiment_result")
    return runs.agg(
        F.count(F.lit(1)).alias("configs"), F.count_if(F.col("injection_rate") >= 99).alias("scaling")
    ).selectExpr("stack(2, 'configs', configs, 'scaling', scaling) AS (tool, rows)")


def compare_row_counts(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Add the rows that ``compare`` returns for each pair: ``(experiment_a, experiment_b, rows)``.

    A scenario with m and n completions gives m x n rows, and one that only one
    side has (or a NULL scenario) gives a row for each completion. So the count
    is all completions of both sides, corrected for the scenarios they share.
    """
    done = events.filter(F.col("event_type") == BURST_COMPLETE).groupBy("experiment_id", "scenario").agg(F.count(F.lit(1)).alias("_m"))
    totals = done.groupBy("experiment_id").agg(F.sum("_m").alias("_total"))
    side = lambda df, name: df.withColumnsRenamed({c: c.replace("_id", "") + f"_{name}" for c in df.columns if c != "scenario"})
    shared = (
        pairs.join(side(done, "a"), "experiment_a").join(side(done, "b"), ["experiment_b", "scenario"])
        .groupBy("experiment_a", "experiment_b").agg(F.sum(F.col("_m_a") * F.col("_m_b") - F.col("_m_a") - F.col("_m_b")).alias("_shared"))
    )
    counted = (
        pairs.join(side(totals, "a"), "experiment_a", "left").join(side(totals, "b"), "experiment_b", "left")
        .join(shared, ["experiment_a", "experiment_b"], "left")
    )
    rows = sum(F.coalesce(c, F.lit(0)) for c in ["_total_a", "_total_b", "_shared"])
    return counted.select("experiment_a", "experiment_b", rows.alias("rows"))


def replay(query_log: DataFrame, compare_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Every logged report request with its logged row count, today's count, and whether they agree.

    Requests of other tools, such as ad-hoc SQL, are left out.

    ``compare_requests`` has the second experiment of each ``compare`` request.
    """
    per_exp = report_row_counts(events).select(
        F.col("experiment_id").alias("_exp"), F.col("tool").alias("_tool1"), F.col("rows").alias("_r1")
    )
    glob = global_row_counts(events).select(F.col("tool").alias("_tool2"), F.col("rows").alias("_r2"))
    log = query_log.where(F.col("tool").isin(*REPORT_TOOLS)).select("query_id", "tool", "experiment_id", F.col("rows_returned").alias("logged_rows"))
    compared = log.filter(F.col("tool") == "compare").join(compare_requests.select("query_id", "experiment_b"), "query_id", "left")
    pairs = compared.select(F.col("experiment_id").alias("experiment_a"), "experiment_b")
    pair_rows = compare_row_counts(pairs.distinct(), events)
    compared = compared.join(
        pair_rows, F.col("experiment_id").eqNullSafe(F.col("experiment_a")) & compared["experiment_b"].eqNullSafe(pair_rows["experiment_b"]), "left"
    ).select("query_id", F.col("rows").alias("_r3"))
    joined = log.join(
        per_exp, (F.col("tool") == F.col("_tool1")) & (F.col("experiment_id") == F.col("_exp")), "left"
    ).join(F.broadcast(glob), F.col("tool") == F.col("_tool2"), "left").join(compared, "query_id", "left")
    replayed = F.when(F.col("tool") == "compare", F.col("_r3")).otherwise(
        F.coalesce(F.col("_r1"), F.when(F.col("tool").isin("configs", "scaling"), F.col("_r2")))
    )
    new_rows = F.coalesce(replayed, F.lit(0)).cast("long")
    return joined.select("query_id", "tool", "experiment_id", "logged_rows", new_rows.alias("new_rows"), (F.col("logged_rows") == new_rows).alias("same_rows"))
