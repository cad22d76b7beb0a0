"""Reports on small rows built by hand, including the awkward ones."""

from pyspark.sql import functions as F

from signal_lake.operators.quantiles import latency_summary
from signal_lake.plans import reports
from signal_lake.schema import conform

EXP = "exp.with'quote"


def _signals(spark, rows, schema):
    return conform(spark.createDataFrame(rows, schema))


def test_timeline_sorts_nulls_last_and_numbers_rows(spark):
    df = _signals(spark, [
        (EXP, None, 5, "a"), (EXP, "2026-03-02T00:00:00.000Z", None, "b"),
        (EXP, "2026-03-02T00:00:00.000Z", 1, "c"), (EXP, "2026-03-01 23:59:59", 9, "d"), ("other", "0", 0, "x"),
    ], "experiment_id string, timestamp string, timestamp_ms long, pod string")
    rows = reports.timeline(df, EXP, limit=3).collect()
    assert [(r["position"], r["pod"]) for r in rows] == [(1, "d"), (2, "c"), (3, "b")]
    page = reports.timeline(df, EXP, limit=3, offset=3).collect()
    assert [(r["position"], r["pod"]) for r in page] == [(4, "a")]


def test_experiment_diff_with_itself_and_quoted_ids(spark):
    df = _signals(spark, [
        (EXP, "BURST_COMPLETE", "s1", 90.0, 100), (EXP, "BURST_COMPLETE", "s1", 92.0, 120),
        (EXP, "BURST_COMPLETE", None, 50.0, 10),
    ], "experiment_id string, event_type string, scenario string, injection_rate_pct double, elapsed_ms long")
    rows = reports.experiment_diff(df, EXP, EXP).collect()
    assert len(rows) == 2 * 2 + 2
    named = sorted((r["a_rate"], r["b_rate"], r["verdict"]) for r in rows if r["scenario"] == "s1")
    assert named == [(90.0, 90.0, "SAME"), (90.0, 92.0, "BETTER"), (92.0, 90.0, "WORSE"), (92.0, 92.0, "SAME")]
    assert sorted(r["verdict"] for r in rows if r["scenario"] is None) == ["SAME", "SAME"]


def test_bottleneck_rank_threshold_and_unknown_experiment(spark):
    df = _signals(spark, [
        (EXP, "metric", "gw_cpu_ratio", 0.8, None, None), (EXP, "metric", "gw_cpu_ratio", 0.81, None, None),
        (EXP, "metric", "CPU_throttle_ratio", 0.99, None, None), (EXP, "metric", "gw_cpu_ratio", float("nan"), None, None),
        (EXP, "event", None, None, "subprocess_kill", 2), (EXP, "event", None, None, "Subprocess_Kill", 3),
    ], "experiment_id string, signal_type string, metric_name string, metric_value double, event_type string, restart_count long")
    rows = [(r["rank"], r["bottleneck"], r["evidence"]) for r in reports.bottleneck_rank(df, EXP).collect()]
    assert rows == [(1, "CPU_SATURATION", 2), (2, "SUBPROCESS_KILLS", 1), (5, "POD_RESTARTS", 5)]
    assert reports.bottleneck_rank(df, "nobody").count() == 0


def test_flow_summary_external_pod_and_flags(spark):
    df = _signals(spark, [
        (EXP, "flow", None, "gw", True), (EXP, "flow", "external", "gw", True),
        (EXP, "flow", "a", "gw", False), (EXP, "flow", "a", "gw", None), (EXP, "flow", "a", "gw", None),
    ], "experiment_id string, signal_type string, src_pod string, dst_pod string, akeyless_flow boolean")
    rows = [(r["source"], r["flow_count"], r["akeyless"]) for r in reports.flow_summary(df, EXP).collect()]
    assert rows == [("a", 2, ""), ("a", 1, ""), ("external", 1, "AKEYLESS"), ("external", 1, "AKEYLESS")]


def test_prediction_verdicts_and_zero_duration(spark):
    df = _signals(spark, [
        (EXP, "BURST_COMPLETE", "s1", 5, 4, 0), (EXP, "BURST_COMPLETE", "s2", 3, 4, 2000),
        (EXP, "BURST_COMPLETE", "s3", 4, None, 1000), (EXP, "BURST_COMPLETE", "s4", None, 4, 1000),
    ], "experiment_id string, event_type string, scenario string, predicted_gw_replicas long, burst_replicas long, elapsed_ms long")
    rows = {r["scenario"]: r for r in reports.prediction_accuracy(df, EXP).collect()}
    assert set(rows) == {"s1", "s2", "s3"}
    assert rows["s1"]["gw_provision_verdict"] == "OVER_PROVISIONED" and rows["s1"]["actual_throughput"] is None
    assert rows["s2"]["gw_provision_verdict"] == "UNDER_PROVISIONED" and rows["s2"]["actual_throughput"] == 2.0
    assert rows["s3"]["gw_provision_verdict"] == "MATCHED"


def test_config_comparison_ranks_nulls_last(spark):
    df = _signals(spark, [
        ("e1", "experiment_result", 100, None), ("e2", "experiment_result", 100, 5000),
        ("e3", "experiment_result", 100, 5000), ("e4", "experiment_result", 100, 7000), ("e5", "experiment_result", 100, 0),
    ], "experiment_id string, signal_type string, pods_requested long, elapsed_ms long")
    ranks = {r["experiment_id"]: (r["speed_rank"], r["pods_per_sec"]) for r in reports.config_comparison(df).collect()}
    assert ranks == {"e5": (1, None), "e2": (2, 20.0), "e3": (2, 20.0), "e4": (4, 100 / 7), "e1": (5, None)}


def test_latency_positions(spark):
    df = spark.createDataFrame([("a", 100), ("a", 200), ("b", 42), ("c", None)], "tool string, ms long")
    got = {r["tool"]: (r["count"], r["p50_secs"], r["p99_secs"], r["max_secs"]) for r in latency_summary(df, ["tool"], "ms").collect()}
    assert got == {"a": (2, 0.2, 0.2, 0.2), "b": (1, 0.042, 0.042, 0.042)}
    many = spark.range(1, 101).select(F.lit("t").alias("tool"), F.col("id").alias("ms"))
    row = latency_summary(many, ["tool"], "ms").first()
    assert (row["p50_secs"], row["p99_secs"]) == (0.051, 0.1)
