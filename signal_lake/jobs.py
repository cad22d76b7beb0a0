"""Runnable jobs: each takes a session and the folder that holds the lake's tables.

Every job reads whole tables from ``root`` (``<root>/<table>.parquet``) and
returns a lazy DataFrame; nothing is collected. Parameters default to the
values the reports have always used and can be overridden by keyword.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake import datasets, extension, gold, lifecycle, maintenance, publication, rebuild, refine, silver
from signal_lake.sources import external
from signal_lake.lake.layout import LakePaths

from signal_lake.operators.quantiles import latency_summary as _latency_summary
from signal_lake.operators import graph
from signal_lake.plans import analytics, configurations, correlations, incidents, replay, reports, restarts, sql_replay, sql_surface
from signal_lake.plans.views import register_signal_views
from signal_lake.session import ensure_utc, scratch_path
from signal_lake.sources.tables import read_signals, read_table

TIMELINE_COLUMNS = ["position", "timestamp", "timestamp_ms", "signal_type", "pod", "event_type", "metric_name", "message"]


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The signal table in the canonical schema."""
    return read_signals(spark, root, "telemetry")


# --- experiment reports -------------------------------------------------------


def timeline(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT, limit: int = 500) -> DataFrame:
    """The earliest rows of one experiment in timeline order, numbered from 1."""
    return reports.timeline(telemetry(spark, root), experiment, limit).select(*TIMELINE_COLUMNS)


def timeline_page(
    spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT, offset: int = 500, limit: int = 500
) -> DataFrame:
    """One page of an experiment's timeline: rows ``offset + 1`` to ``offset + limit``."""
    return reports.timeline(telemetry(spark, root), experiment, limit, offset).select(*TIMELINE_COLUMNS)


def burst_summary(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """Peak pods, injection rate, duration, kills and drops per scenario of one experiment."""
    return reports.burst_summary(telemetry(spark, root), experiment)


def experiment_diff(
    spark: SparkSession, root: str, a: str = reports.DEFAULT_EXPERIMENT, b: str = reports.DEFAULT_EXPERIMENT + " "
) -> DataFrame:
    """Completed bursts of two experiments side by side with rate and duration deltas and a verdict."""
    return reports.experiment_diff(telemetry(spark, root), a, b)


def bottleneck_rank(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """Up to five ranked bottleneck causes of one experiment with evidence and advice."""
    return reports.bottleneck_rank(telemetry(spark, root), experiment)


def phase_breakdown(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """Completed phases of one experiment with their durations, in scenario and time order."""
    return reports.phase_breakdown(telemetry(spark, root), experiment)


def flow_summary(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """The 50 busiest network flow groups of one experiment."""
    return reports.flow_summary(telemetry(spark, root), experiment)


def prediction_accuracy(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """Predicted against actual throughput and time for one experiment's completed bursts."""
    return reports.prediction_accuracy(telemetry(spark, root), experiment)


def config_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded run ranked by duration among runs that requested as many pods."""
    return reports.config_comparison(telemetry(spark, root))


def scaling_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Capacity ratios of runs with an injection rate of 99% or more."""
    return reports.scaling_formulas(telemetry(spark, root))


def gold_experiment_summaries(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Peaks, duration and event count per experiment and scenario, published as a Gold table."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    gold.publish(spark, reports.gold_experiment_summaries(telemetry(spark, root)), lake, "experiment_summaries")
    return gold.read_gold(spark, lake, "experiment_summaries")


def gold_phase_timings(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Every completed phase of all experiments, published as a Gold table and read in experiment, scenario and time order."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    gold.publish(spark, reports.gold_phase_timings(telemetry(spark, root)), lake, "phase_timings")
    return gold.read_gold(spark, lake, "phase_timings").orderBy(*[F.col(c).asc_nulls_last() for c in ("experiment_id", "scenario", "timestamp")])


def network_aggregates(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Traffic between workloads per experiment and scenario, published as a Gold table."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    gold.publish(spark, analytics.network_aggregates(telemetry(spark, root)), lake, "network_aggregates")
    return gold.read_gold(spark, lake, "network_aggregates")


def scenario_history(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario followed through all experiments that ran it, with a verdict against the one before."""
    return analytics.scenario_history(telemetry(spark, root))


def publish_experiment_reports(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish six reports for every experiment as tables, and return how many rows each experiment has in each."""
    return publication.publish_reports(spark, telemetry(spark, root), LakePaths(lake_root or scratch_path(spark, "lake")))


def incident_windows(spark: SparkSession, root: str, gap_ms: int = incidents.GAP_MS) -> DataFrame:
    """Trouble signals of each experiment grouped into incidents, with what came first and what was hit."""
    return incidents.incident_windows(telemetry(spark, root), gap_ms)


def pod_restart_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Restarts of every pod over time, with the running total and the scenario that ran at each."""
    return restarts.pod_restart_timeline(telemetry(spark, root))


def best_run_configs(spark: SparkSession, root: str) -> DataFrame:
    """For each pod count, the successful run configurations that no other beats on replicas and speed."""
    return configurations.best_run_configs(telemetry(spark, root))


# --- latency ----------------------------------------------------------------------


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """p50, p99 and max request duration in seconds per report tool, from the request log."""
    return _latency_summary(read_table(spark, root, "query_log"), ["tool"], "duration_ms")


def gateway_latency_by_operation(spark: SparkSession, root: str) -> DataFrame:
    """p50, p99 and max gateway request time in seconds per gateway operation."""
    return _latency_summary(telemetry(spark, root), ["gw_operation"], "gw_request_duration_ms")


# --- analyses over telemetry -------------------------------------------------------


def tumbling_window(spark: SparkSession, root: str, width_ms: int = analytics.MINUTE_MS) -> DataFrame:
    """Rows per signal kind in one-minute buckets of event time."""
    return analytics.tumbling_counts(telemetry(spark, root), width_ms)


def clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Rows per signal kind and signed gap between text timestamp and epoch ms (within 500 ms)."""
    return analytics.clock_skew(telemetry(spark, root))


def dedup_signals(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Drop shipper retries: write one copy of each repeated row with its copy count, then summarize.

    The deduplicated table (72 columns plus ``copies``) is written to
    ``output`` (default: a new folder under the shared checkpoint folder);
    the summary reads it back, so the dedup runs once.
    """
    path = output or scratch_path(spark, "deduplicated-telemetry")
    analytics.deduplicate(telemetry(spark, root)).write.mode("overwrite").parquet(path)
    return analytics.dedup_summary(spark.read.parquet(path))


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Samples, NaN samples and min, max and mean value per experiment, metric and minute."""
    return analytics.metric_rollup(telemetry(spark, root))


def experiment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every experiment's bottleneck evidence and top-ranked cause."""
    return analytics.experiment_scorecard(telemetry(spark, root))


def daily_signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC day and signal kind with weekday and first and last event time."""
    return analytics.daily_signal_counts(telemetry(spark, root))


def metric_name_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted metric names per experiment and the expected gateway metrics it lacks."""
    return analytics.metric_name_sets(telemetry(spark, root))


def scenario_config_struct(spark: SparkSession, root: str) -> DataFrame:
    """Run scenario names parsed into a configuration struct and map, with run counts."""
    return analytics.scenario_config_struct(telemetry(spark, root))


def pseudonymize_pods(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256, MD5 and base64 forms of every pod name, with row counts."""
    return analytics.pseudonymize_pods(telemetry(spark, root))


def pod_workload_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows, pods and longest name per namespace and workload (pod name without generated suffixes)."""
    return analytics.pod_workload_names(telemetry(spark, root))


def log_error_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Log messages grouped by signature (digits masked, white space collapsed) and level."""
    return analytics.log_error_signatures(telemetry(spark, root))


def duration_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Gateway requests per power-of-ten band of their duration."""
    return analytics.duration_log_histogram(telemetry(spark, root))


def report_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows for each event type the reports name, zero for absent ones."""
    return analytics.report_event_type_counts(spark, telemetry(spark, root))


def promote_raw_fields(spark: SparkSession, root: str) -> DataFrame:
    """trace_id and attempt promoted from the JSON text in raw."""
    return analytics.promote_raw_fields(telemetry(spark, root))


def experiments_above_average_kills(spark: SparkSession, root: str) -> DataFrame:
    """Experiments with more subprocess kills than the mean over experiments with any."""
    return analytics.experiments_above_average_kills(telemetry(spark, root))


def minute_grid_gaps(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """Every minute of one experiment's active span with its metric sample count."""
    return analytics.minute_grid_gaps(telemetry(spark, root), experiment)


def cpu_threshold_grid(spark: SparkSession, root: str) -> DataFrame:
    """CPU samples above each of a fixed list of thresholds, per experiment."""
    return analytics.cpu_threshold_grid(telemetry(spark, root))


def experiment_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pods, nodes, scenarios and clusters per experiment."""
    return analytics.experiment_footprint(telemetry(spark, root))


def signal_volume_cube(spark: SparkSession, root: str) -> DataFrame:
    """Row counts by cluster and signal kind with subtotals and a grand total."""
    return analytics.signal_volume_cube(telemetry(spark, root))


def run_duration_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of run duration on requested pods per gateway replica count."""
    return analytics.run_duration_regression(telemetry(spark, root))


def approx_gateway_p99(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 and p99 gateway request time per operation."""
    return analytics.approx_gateway_p99(telemetry(spark, root))


def approx_pod_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pods per experiment."""
    return analytics.approx_pod_cardinality(telemetry(spark, root))


def scenario_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Scenarios in order of first appearance and first and last event types, per experiment."""
    return analytics.scenario_sequences(telemetry(spark, root))


def experiment_health_flags(spark: SparkSession, root: str) -> DataFrame:
    """Yes-or-no health flags and an HTTP error-class mask per experiment."""
    return analytics.experiment_health_flags(telemetry(spark, root))


def run_speed_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Position of each run's duration among runs of the same requested pod count."""
    return analytics.run_speed_distribution(telemetry(spark, root))


def rolling_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last five CPU samples and of the trailing minute, per pod and metric."""
    return analytics.rolling_cpu(telemetry(spark, root))


def cpu_over_last_scrapes(spark: SparkSession, root: str, scrapes: int = 3) -> DataFrame:
    """Mean and peak CPU of each experiment over its latest three sampling times."""
    return analytics.cpu_over_last_scrapes(telemetry(spark, root), scrapes)


def poll_tick_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Change in running pods and time between successive poll ticks of each scenario."""
    return analytics.poll_tick_deltas(telemetry(spark, root))


def last_poll_per_scenario(spark: SparkSession, root: str) -> DataFrame:
    """The latest poll tick of every experiment and scenario."""
    return analytics.last_poll_per_scenario(telemetry(spark, root))


def scenarios_in_both(
    spark: SparkSession, root: str, a: str = reports.DEFAULT_EXPERIMENT, b: str = reports.DEFAULT_EXPERIMENT + " "
) -> DataFrame:
    """Scenarios with a completed burst in both of two experiments."""
    return analytics.scenarios_in_both(telemetry(spark, root), a, b)


def new_drop_paths(spark: SparkSession, root: str) -> DataFrame:
    """Pod-to-pod paths with dropped flows in the second half of the period only."""
    return analytics.new_drop_paths(telemetry(spark, root))


def tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, errors, timeouts, cancellations and rows returned per report tool."""
    return analytics.tool_usage(read_table(spark, root, "query_log"))


def experiment_results_view(spark: SparkSession, root: str) -> DataFrame:
    """Define the ``experiment_results`` view over telemetry and return its rows."""
    return analytics.define_experiment_results_view(telemetry(spark, root))


def connectivity_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages per experiment from connectivity lost and resumed events."""
    return analytics.connectivity_outages(telemetry(spark, root))


def signal_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store telemetry by signal kind, register a view ``events_<kind>`` for each and return each view's row count.

    A view reads only its own kind's folder.
    """
    path = output or scratch_path(spark, "signals")
    df = telemetry(spark, root)
    external.export_partitioned(df, path, ["signal_type"])
    by_kind = external.read_exported(spark, path, df.schema, ["signal_type"])
    register_signal_views(by_kind)
    return analytics.signal_kind_counts(by_kind)


# --- time correlation ---------------------------------------------------------------


def join_interval(spark: SparkSession, root: str, before_ms: int = 5_000, after_ms: int = 0) -> DataFrame:
    """Each subprocess kill with every CPU sample of its experiment in the five seconds up to it."""
    return correlations.kills_with_cpu_window(telemetry(spark, root), before_ms, after_ms)


def join_tolerance(spark: SparkSession, root: str, tolerance_ms: int = 10_000) -> DataFrame:
    """Kills and connectivity losses of the same experiment within ten seconds either way."""
    return correlations.kills_near_connectivity_loss(telemetry(spark, root), tolerance_ms)


def join_asof(spark: SparkSession, root: str, tolerance_ms: int = 60_000) -> DataFrame:
    """Each kill with the nearest CPU sample of its experiment within a minute."""
    return correlations.nearest_cpu_to_kills(telemetry(spark, root), tolerance_ms)


def cpu_before_kills(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, kills preceded by CPU saturation in the five seconds before."""
    return correlations.cpu_before_kills(telemetry(spark, root))


# --- lake: refinement, audit, lifecycle ----------------------------------------------

SILVER_RESULT_COLUMNS = [
    "file_path", "line_no", "signal_type", "event_date", "timestamp", "timestamp_ms",
    "experiment_id", "metric_value", "dst_port", "raw",
]


def refine_batch(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Refine every landed Bronze line into a Silver lake and return the Silver rows.

    Writes Silver (partitioned by kind, date and batch), the quarantine, the
    per-file audit and the progress record under ``lake_root`` (default: a
    new folder under the shared checkpoint folder). Running it again over
    the same lake adds nothing.
    """
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    silver.refine_batch(spark, read_table(spark, root, "bronze_lines"), lake)
    return silver.read_silver(spark, lake).select(*SILVER_RESULT_COLUMNS)


def rebuild_silver(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild all of Silver from every Bronze line into a fresh Silver folder, then switch readers to it."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    fresh = rebuild.rebuild_silver(spark, read_table(spark, root, "bronze_lines"), lake)
    return silver.read_silver(spark, fresh).select(*SILVER_RESULT_COLUMNS)


def stream_catchup(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Refine only the Bronze files that the lake listing shows without a refined copy, and return their Silver rows."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    silver.catch_up_batch(spark, read_table(spark, root, "bronze_lines"), read_table(spark, root, "lake_files"), lake)
    return silver.read_silver(spark, lake).select(*SILVER_RESULT_COLUMNS)


def extend_silver_schema(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write Silver with a typed column for each field outside the canonical schema, and return these fields."""
    lines = read_table(spark, root, "bronze_lines").filter(refine.is_bronze_ndjson(F.col("file_path")))
    return extension.extend_silver(spark, lines, LakePaths(lake_root or scratch_path(spark, "lake")))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze line that cannot become a Silver row, with its file, line number and kind."""
    lines = read_table(spark, root, "bronze_lines").filter(refine.is_bronze_ndjson(F.col("file_path")))
    return refine.quarantined_lines(refine.classify_lines(lines))


def stream_ingest_stats(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Refine every landed Bronze line and return the audit: per file, lines that became Silver rows, bad and blank lines."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    silver.refine_batch(spark, read_table(spark, root, "bronze_lines"), lake)
    return silver.read_audit(spark, lake).drop("run_at", "batch_id")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Canonical numeric fields whose JSON kind varies between raw lines."""
    return refine.schema_drift(read_table(spark, root, "bronze_lines"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per signal kind: how many raw lines landed over six hours after their event time."""
    return refine.late_arrivals(read_table(spark, root, "bronze_lines"), read_table(spark, root, "lake_files"))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Experiment-result dataset lines in the canonical schema (selected columns shown)."""
    rows = datasets.conform_dataset_lines(read_table(spark, root, "dataset_lines"))
    return rows.select(
        "data_file", "line_no", "experiment_id", "scenario", "timestamp_ms", "pods_requested", "running",
        "injection_rate", "timestamp", "raw",
    )


def unrefined_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze NDJSON files without a refined Silver copy in the lake listing."""
    return lifecycle.unrefined_files(read_table(spark, root, "lake_files"))


def gold_refresh_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per Silver batch, how long its files waited from landing until Gold with them was published."""
    return lifecycle.refresh_lag(*(read_table(spark, root, name) for name in ("silver_batches", "lake_files", "gold_versions")))


def file_inventory(spark: SparkSession, root: str, now: datetime = lifecycle.DEFAULT_NOW) -> DataFrame:
    """The lake's files with tier, extension, size, age and compaction eligibility."""
    return lifecycle.inventory(read_table(spark, root, "lake_files"), now)


def compact_aged(spark: SparkSession, root: str, now: datetime = lifecycle.DEFAULT_NOW, lake_root: str | None = None) -> DataFrame:
    """Copy the listed lake's aged, refined Bronze files to Parquet and return them with their good-line counts.

    All lines are copied, and each source is recorded as superseded once its copy is in place.
    """
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    lines = read_table(spark, root, "bronze_lines")
    plan = lifecycle.compaction_plan(read_table(spark, root, "lake_files"), lines, now)
    aged = lines.join(plan.select(F.col("source_path").alias("file_path")), "file_path", "left_semi")
    maintenance.copy_lines(spark, lake, aged, now)
    return plan


def expire_aged(
    spark: SparkSession, root: str, now: datetime = lifecycle.DEFAULT_NOW, days: int = lifecycle.RETENTION_DAYS, dry_run: bool = False, lake_root: str | None = None
) -> DataFrame:
    """Store telemetry as Silver, apply retention by row time, and return kept and expired rows per signal kind.

    Bronze files are judged by the listing in ``lake_files``. Gold is rebuilt
    from the rows that stay.
    """
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    silver.store_table(spark, telemetry(spark, root), lake, "telemetry")
    return maintenance.expire(spark, lake, now, days, dry_run, read_table(spark, root, "lake_files"))


def manifest_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset manifest entry with existence, non-blank lines and whether it is replaced."""
    return datasets.manifest_status(read_table(spark, root, "dataset_manifest"), read_table(spark, root, "dataset_lines"))


def ingest_datasets(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land the manifest's datasets in a Bronze folder and return what landed per name."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    landed, _ = datasets.ingest_datasets(
        read_table(spark, root, "dataset_manifest"), read_table(spark, root, "dataset_lines"), lake
    )
    return landed


# --- Gold and exports --------------------------------------------------------------------


def materialize_gold(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build both Gold aggregates from all telemetry, publish each whole, and report row counts."""
    lake = LakePaths(lake_root or scratch_path(spark, "lake"))
    return gold.materialize_gold(spark, telemetry(spark, root), lake)


def export_partitioned(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store telemetry as Parquet partitioned by kind and UTC date, and report rows per partition."""
    path = output or scratch_path(spark, "export")
    df = telemetry(spark, root).withColumn("event_date", F.to_date(F.timestamp_millis("timestamp_ms")))
    external.export_partitioned(df, path, ["signal_type", "event_date"])
    return external.partition_counts(spark, path, df.schema, ["signal_type", "event_date"])


# --- SQL, tools and the request log --------------------------------------------------------

DEFAULT_SQL = "SELECT signal_type, tumbling_window(timestamp_ms, 60000) AS minute, count(*) AS rows FROM events GROUP BY 1, 2"


def sql_query(spark: SparkSession, root: str, statement: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the lake's tables (``events``, ``events_<kind>``, ``query_log``) and time functions."""
    sql_surface.register_tables(spark, telemetry(spark, root), read_table(spark, root, "query_log"))
    return sql_surface.run_sql(spark, statement, args)


def sql_table_functions(spark: SparkSession, root: str, experiment: str = reports.DEFAULT_EXPERIMENT) -> DataFrame:
    """The burst summary called as a SQL table function, with the experiment passed as a value."""
    sql_surface.register_tables(spark, telemetry(spark, root))
    return spark.sql("SELECT * FROM burst_summary(:experiment)", args={"experiment": experiment})


def report_tool(spark: SparkSession, root: str, tool: str = "bottlenecks", **args) -> DataFrame:
    """Run a named report tool with its arguments (default: bottlenecks of the default experiment)."""
    if tool == "query":
        sql_surface.register_tables(spark, telemetry(spark, root), read_table(spark, root, "query_log"))
    return sql_surface.run_tool(spark, telemetry(spark, root), tool, **args)


def replay_query_log(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request with its logged and its replayed row count."""
    return replay.replay(read_table(spark, root, "query_log"), read_table(spark, root, "compare_requests"), telemetry(spark, root))


def replay_sql_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct SQL statement of the request log, run again over the lake's tables, with its old and new row counts.

    The statements see ``events``, ``events_<kind>``, ``gold_summaries`` and the time functions in a session of their own.
    """
    lake = LakePaths(scratch_path(spark, "lake"))
    gold.materialize_gold(spark, telemetry(spark, root), lake).collect()
    session = spark.newSession()
    ensure_utc(session)
    sql_surface.register_tables(session, sql_replay.stored_by_experiment(telemetry(session, root)))
    gold.gold_union(session, lake).createOrReplaceTempView("gold_summaries")
    return sql_replay.replay_statements(session, sql_replay.logged_statements(read_table(spark, root, "query_log")))


HOT_GATEWAY_POD = "token-gateway-7f9c5d8b44-hx2lq"


def flow_reachability(spark: SparkSession, root: str, start: str = HOT_GATEWAY_POD) -> DataFrame:
    """Pods reachable from a start pod along forwarded flows, with the least number of hops."""
    df = telemetry(spark, root)
    edges = df.filter(
        (F.col("signal_type") == "flow") & (F.col("verdict") == "FORWARDED")
        & F.col("src_pod").isNotNull() & F.col("dst_pod").isNotNull()
    )
    return graph.reachable(edges, start, "src_pod", "dst_pod").select(F.col("node").alias("pod"), "hops")


# --- added lake and report analyses -------------------------------------------------------


def shipper_health(spark: SparkSession, root: str) -> DataFrame:
    """Per shipper and signal kind: files, good, bad, blank and late lines, and the bad-line share."""
    return refine.shipper_health(read_table(spark, root, "bronze_lines"), read_table(spark, root, "lake_files"))


def burst_ramp_times(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and scenario: time from the first poll tick to 90% of the peak running pods."""
    return analytics.burst_ramp_times(telemetry(spark, root))
