"""SQL access to the lake: ad-hoc statements, the reports as table functions, and named tools.

``register_tables`` puts the signal table (as ``events`` and
``events_<kind>``), the request log and the time functions in the session
catalog. ``run_sql`` runs any statement over them: Spark parses and
analyses it at once, so bad SQL and unknown tables raise immediately.
``register_table_functions`` defines the reports as SQL table functions
(``SELECT * FROM burst_summary('soak-gw-baseline')``); arguments are
values, never pasted into the text, so IDs with quotes or dots are safe.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from signal_lake.functions.time import register_time_functions
from signal_lake.plans import reports
from signal_lake.plans.views import register_signal_views

_BURST_SUMMARY = """
SELECT scenario, max(running) AS max_running, max(injected) AS max_injected,
       max(injection_rate_pct) AS injection_rate_pct, max(elapsed_ms) AS duration_ms,
       max(peak_running) AS peak_running,
       count_if(event_type = 'subprocess_kill') AS kill_count, count_if(verdict = 'DROPPED') AS drop_count
FROM {events}
WHERE experiment_id = experiment
  AND (event_type IN ('POLL_TICK', 'BURST_COMPLETE', 'subprocess_kill') OR signal_type = 'flow')
GROUP BY scenario ORDER BY scenario NULLS LAST"""

_EXPERIMENT_DIFF = """
WITH side_a AS (SELECT scenario, injection_rate_pct AS rate, elapsed_ms AS ms FROM {events}
                WHERE experiment_id = a AND event_type = 'BURST_COMPLETE'),
     side_b AS (SELECT scenario, injection_rate_pct AS rate, elapsed_ms AS ms FROM {events}
                WHERE experiment_id = b AND event_type = 'BURST_COMPLETE')
SELECT coalesce(side_a.scenario, side_b.scenario) AS scenario, side_a.rate AS a_rate, side_b.rate AS b_rate,
       side_b.rate - side_a.rate AS rate_delta, side_a.ms AS a_ms, side_b.ms AS b_ms, side_b.ms - side_a.ms AS ms_delta,
       CASE WHEN side_b.rate > side_a.rate + 1 THEN 'BETTER' WHEN side_b.rate < side_a.rate - 1 THEN 'WORSE'
            ELSE 'SAME' END AS verdict
FROM side_a FULL OUTER JOIN side_b ON side_a.scenario = side_b.scenario
ORDER BY scenario NULLS LAST"""

_PHASE_BREAKDOWN = """
SELECT scenario, event_type, elapsed_ms AS duration_ms FROM {events}
WHERE experiment_id = experiment AND event_type = 'PHASE_COMPLETE'
ORDER BY scenario NULLS LAST, timestamp_ms NULLS LAST"""

_FLOW_SUMMARY = """
SELECT coalesce(src_pod, 'external') AS source, coalesce(dst_pod, 'external') AS destination,
       protocol, verdict, l7_type, flow_count,
       CASE WHEN akeyless_flow THEN 'AKEYLESS' ELSE '' END AS akeyless
FROM (SELECT src_pod, dst_pod, protocol, verdict, l7_type, akeyless_flow, count(*) AS flow_count
      FROM {events} WHERE experiment_id = experiment AND signal_type = 'flow'
      GROUP BY src_pod, dst_pod, protocol, verdict, l7_type, akeyless_flow
      ORDER BY flow_count DESC, src_pod NULLS LAST, dst_pod NULLS LAST, protocol NULLS LAST,
               verdict NULLS LAST, l7_type NULLS LAST, akeyless_flow NULLS LAST
      LIMIT 50)"""

_PREDICTION_ACCURACY = """
SELECT scenario, predicted_gw_replicas,
       try_divide(CAST(burst_replicas AS DOUBLE), CAST(elapsed_ms AS DOUBLE) / 1000.0D) AS actual_throughput,
       predicted_throughput, predicted_min_secs, CAST(elapsed_ms AS DOUBLE) / 1000.0D AS actual_secs,
       prediction_verdict AS verdict, prediction_error_pct AS error_pct, prediction_formula AS formula,
       CASE WHEN predicted_gw_replicas > burst_replicas THEN 'OVER_PROVISIONED'
            WHEN predicted_gw_replicas < burst_replicas THEN 'UNDER_PROVISIONED' ELSE 'MATCHED' END AS gw_provision_verdict
FROM {events}
WHERE experiment_id = experiment AND event_type = 'BURST_COMPLETE' AND predicted_gw_replicas IS NOT NULL
ORDER BY scenario NULLS LAST"""

_CONFIG_COMPARISON = """
SELECT experiment_id, scenario, gateway_replicas AS gw, webhook_replicas AS wh, pods_requested,
       running AS pods_running, elapsed_ms AS duration_ms, injection_rate, init_containers,
       CAST(elapsed_ms AS DOUBLE) / 1000.0D AS duration_secs,
       try_divide(CAST(pods_requested AS DOUBLE), CAST(elapsed_ms AS DOUBLE) / 1000.0D) AS pods_per_sec,
       CAST(rank() OVER (PARTITION BY pods_requested ORDER BY elapsed_ms NULLS LAST) AS BIGINT) AS speed_rank
FROM {events} WHERE signal_type = 'experiment_result'
ORDER BY pods_requested NULLS LAST, speed_rank NULLS LAST"""

_SCALING_FORMULAS = """
SELECT experiment_id, scenario, gateway_replicas AS gw, webhook_replicas AS wh, pods_requested AS pods,
       elapsed_ms AS duration_ms,
       try_divide(CAST(pods_requested AS DOUBLE), CAST(gateway_replicas AS DOUBLE)) AS pods_per_gw,
       try_divide(CAST(pods_requested AS DOUBLE), CAST(elapsed_ms AS DOUBLE) / 1000.0D) AS pods_per_sec,
       try_divide(CAST(gateway_replicas AS DOUBLE), CAST(webhook_replicas AS DOUBLE)) AS gw_wh_ratio
FROM {events} WHERE signal_type = 'experiment_result' AND injection_rate >= 99
ORDER BY pods NULLS LAST, gw NULLS LAST"""


def _bottleneck_rank_sql() -> str:
    rows = ", ".join(
        f"{rank}L, '{name}', {col}, '{advice}'"
        for (rank, name, advice), col in zip(reports.BOTTLENECKS, reports.EVIDENCE_COLUMNS)
    )
    return f"""
WITH e AS (
  SELECT count_if(signal_type = 'metric' AND contains(metric_name, 'cpu') AND metric_value > 0.8) AS high_cpu,
         count_if(event_type = 'subprocess_kill') AS kills,
         count_if(event_type IN ('connectivity_lost', 'connectivity_resumed')) AS connectivity,
         count_if(signal_type = 'flow' AND verdict = 'DROPPED') AS drops,
         CAST(coalesce(sum(CASE WHEN restart_count > 0 THEN restart_count END), 0) AS BIGINT) AS restarts
  FROM {{events}} WHERE experiment_id = experiment)
SELECT rank, bottleneck, evidence, recommendation FROM (
  SELECT stack(5, {rows}) AS (rank, bottleneck, evidence, recommendation) FROM e)
WHERE evidence > 0 ORDER BY rank"""


# Each report as a SQL table function: (parameters, result columns, body).
TABLE_FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "burst_summary": (
        "experiment STRING",
        "scenario STRING, max_running BIGINT, max_injected BIGINT, injection_rate_pct DOUBLE, duration_ms BIGINT, "
        "peak_running BIGINT, kill_count BIGINT, drop_count BIGINT",
        _BURST_SUMMARY,
    ),
    "experiment_diff": (
        "a STRING, b STRING",
        "scenario STRING, a_rate DOUBLE, b_rate DOUBLE, rate_delta DOUBLE, a_ms BIGINT, b_ms BIGINT, ms_delta BIGINT, "
        "verdict STRING",
        _EXPERIMENT_DIFF,
    ),
    "bottleneck_rank": (
        "experiment STRING",
        "rank BIGINT, bottleneck STRING, evidence BIGINT, recommendation STRING",
        _bottleneck_rank_sql(),
    ),
    "phase_breakdown": ("experiment STRING", "scenario STRING, event_type STRING, duration_ms BIGINT", _PHASE_BREAKDOWN),
    "flow_summary": (
        "experiment STRING",
        "source STRING, destination STRING, protocol STRING, verdict STRING, l7_type STRING, flow_count BIGINT, "
        "akeyless STRING",
        _FLOW_SUMMARY,
    ),
    "prediction_accuracy": (
        "experiment STRING",
        "scenario STRING, predicted_gw_replicas BIGINT, actual_throughput DOUBLE, predicted_throughput DOUBLE, "
        "predicted_min_secs DOUBLE, actual_secs DOUBLE, verdict STRING, error_pct DOUBLE, formula STRING, "
        "gw_provision_verdict STRING",
        _PREDICTION_ACCURACY,
    ),
    "config_comparison": (
        "",
        "experiment_id STRING, scenario STRING, gw BIGINT, wh BIGINT, pods_requested BIGINT, pods_running BIGINT, "
        "duration_ms BIGINT, injection_rate DOUBLE, init_containers BIGINT, duration_secs DOUBLE, pods_per_sec DOUBLE, "
        "speed_rank BIGINT",
        _CONFIG_COMPARISON,
    ),
    "scaling_formulas": (
        "",
        "experiment_id STRING, scenario STRING, gw BIGINT, wh BIGINT, pods BIGINT, duration_ms BIGINT, "
        "pods_per_gw DOUBLE, pods_per_sec DOUBLE, gw_wh_ratio DOUBLE",
        _SCALING_FORMULAS,
    ),
}


def register_table_functions(spark: SparkSession, events_view: str = "events") -> list[str]:
    """Define every report as a temporary SQL table function over ``events_view``."""
    for name, (params, returns, body) in TABLE_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) "
            f"RETURN {body.format(events=events_view)}"
        )
    return list(TABLE_FUNCTIONS)


def register_tables(spark: SparkSession, events: DataFrame, query_log: DataFrame | None = None) -> list[str]:
    """Register ``events``, ``events_<kind>``, ``query_log``, the time functions and the report table functions."""
    register_time_functions(spark)
    events.createOrReplaceTempView("events")
    names = ["events", *register_signal_views(events)]
    if query_log is not None:
        query_log.createOrReplaceTempView("query_log")
        names.append("query_log")
    register_table_functions(spark)
    return names


def run_sql(spark: SparkSession, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run one SQL statement over the registered tables; named ``:params`` come from ``args`` as values."""
    return spark.sql(statement, args=args or None)


# The service's tool names and the report each one runs.
TOOLS = {
    "timeline": "timeline",
    "burst_summary": "burst_summary",
    "compare": "experiment_diff",
    "bottlenecks": "bottleneck_rank",
    "phases": "phase_breakdown",
    "flows": "flow_summary",
    "predict": "prediction_accuracy",
    "configs": "config_comparison",
    "scaling": "scaling_formulas",
}


def run_tool(spark: SparkSession, events: DataFrame, tool: str, **args: Any) -> DataFrame:
    """Run a named tool with its arguments and return the report's rows.

    ``timeline`` takes ``experiment`` and ``limit``; ``compare`` takes ``a``
    and ``b``; ``configs`` and ``scaling`` take none; the others take
    ``experiment``; ``query`` takes ``sql`` (and optional ``args``) and
    needs the tables registered (``register_tables``).
    """
    if tool == "query":
        return run_sql(spark, args["sql"], args.get("args"))
    if tool not in TOOLS:
        raise ValueError(f"unknown tool {tool!r}; expected one of {sorted([*TOOLS, 'query'])}")
    report = TOOLS[tool]
    if report == "timeline":
        return reports.timeline(events, args.get("experiment", reports.DEFAULT_EXPERIMENT), int(args.get("limit", 500)))
    return reports.REPORTS[report](events, **args)
