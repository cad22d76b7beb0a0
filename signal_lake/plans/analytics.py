"""Analyses over the canonical signal table beyond the fixed reports.

Each function takes the signal DataFrame (and parameters) and returns a lazy
DataFrame built from built-in expressions only. Aggregations rely on Spark's
partial (map-side) aggregation, so a hot experiment or pod is collapsed
before the shuffle; windows are used only where the order of rows within a
group is the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signal_lake.functions.time import asof_nearest, tumbling_window
from signal_lake.operators.ranking import each_copy, medians, value_places
from signal_lake.operators.running import join_equal, running
from signal_lake.operators.sequence import DAY_MS, with_halo
from signal_lake.plans.reports import (
    BURST_COMPLETE,
    CONNECTIVITY_LOST,
    CONNECTIVITY_RESUMED,
    DEFAULT_EXPERIMENT,
    DROPPED,
    POLL_TICK,
    SUBPROCESS_KILL,
    bottleneck_evidence,
    for_experiment,
    is_cpu_metric,
    top_bottleneck,
)
from signal_lake.schema import iso_instant_ms

MINUTE_MS = 60_000

# Event types that the reports name, in the order they are listed.
REPORT_EVENT_TYPES = [
    "POLL_TICK",
    "BURST_COMPLETE",
    "PHASE_COMPLETE",
    "subprocess_kill",
    "connectivity_lost",
    "connectivity_resumed",
]

# CPU thresholds of the saturation grid.
CPU_THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]

# Gateway metrics every experiment is expected to report.
EXPECTED_GATEWAY_METRICS = ["gw_cpu_ratio", "mem_ratio", "wh_queue_depth"]

# Start of the second half of the four observed weeks (2026-03-16T00:00:00Z).
SECOND_HALF_START_MS = 1_773_619_200_000


def _cpu_samples(df: DataFrame) -> DataFrame:
    return df.filter(is_cpu_metric())


def tumbling_counts(df: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Rows per signal kind in fixed buckets of event time; NULL time is its own bucket."""
    return df.groupBy(
        "signal_type", tumbling_window(F.col("timestamp_ms"), F.lit(width_ms)).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("rows"))


def clock_skew(df: DataFrame, tolerance_ms: int = 500) -> DataFrame:
    """Rows per signal kind and signed gap between the text timestamp and epoch ms.

    The gap is NULL when the text is not one of the known forms or the two
    disagree by more than the tolerance.
    """
    text_ms = iso_instant_ms(F.col("timestamp"))
    gap = asof_nearest(F.col("timestamp_ms"), text_ms, F.lit(tolerance_ms))
    return df.groupBy("signal_type", gap.alias("gap")).agg(F.count(F.lit(1)).alias("rows"))


# Digests are told apart by their place in bitmaps: 4,096 of 4 kB at most, however many rows repeat.
BITMAP_BITS = 1 << 15
DIGEST_PLACES = 1 << 27


def repeated_places(digests: DataFrame) -> DataFrame:
    """Bitmaps of the places that hold a digest found more than once."""
    repeated = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    placed = repeated.select(F.pmod("digest", F.lit(DIGEST_PLACES)).alias("place"))
    return placed.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("__bitmap")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("__places")
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row, with ``copies``, its number of arrivals.

    Rows are equal when every column is: NULL equals NULL, NaN equals NaN, text
    is exact. Equal rows have equal digests, so a row whose digest occurs once
    stands alone and stays where it is. Only digests are shuffled, and the rows
    that may be repeated, which are then compared in full. ``df`` is read three
    times and must give the same rows each time.
    """
    digest = F.xxhash64(*df.columns)
    bitmaps = F.broadcast(repeated_places(df.select(digest.alias("digest"))))
    placed = df.withColumn("__place", F.pmod(digest, F.lit(DIGEST_PLACES)))
    placed = placed.join(bitmaps, F.expr(f"__place div {BITMAP_BITS}") == F.col("__bitmap"), "left")
    octet = F.conv(F.hex(F.expr(f"substring(__places, int(__place % {BITMAP_BITS} div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(octet, (F.col("__place") % 8).cast("int")) == 1, F.lit(False))
    alone = placed.where(~marked).select(*df.columns, F.lit(1).cast("long").alias("copies"))
    compared = placed.where(marked).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return alone.unionAll(compared)


def dedup_summary(deduped: DataFrame) -> DataFrame:
    """Rows and distinct rows per experiment and signal kind, from a deduplicated table."""
    return deduped.groupBy("experiment_id", "signal_type").agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def metric_rollup(df: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Sample count, NaN count and min, max and mean value per experiment, metric and minute."""
    v = F.col("metric_value")
    real = F.when(~F.isnan(v), v)
    return (
        df.filter(
            (F.col("signal_type") == "metric")
            & F.col("experiment_id").isNotNull()
            & F.col("metric_name").isNotNull()
            & F.col("timestamp_ms").isNotNull()
        )
        .groupBy("experiment_id", "metric_name", tumbling_window(F.col("timestamp_ms"), F.lit(width_ms)).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.isnan(v)).alias("nan_samples"),
            F.min(real).alias("min_value"),
            F.max(real).alias("max_value"),
            F.avg(real).alias("mean_value"),
        )
    )


def experiment_scorecard(df: DataFrame) -> DataFrame:
    """Every experiment's five bottleneck evidence values and its top-ranked cause, in one aggregate."""
    return (
        df.filter(F.col("experiment_id").isNotNull())
        .groupBy("experiment_id")
        .agg(F.count(F.lit(1)).alias("rows"), *bottleneck_evidence())
        .select("experiment_id", "rows", "high_cpu", "kills", "connectivity", "drops", "restarts",
                top_bottleneck().alias("top_bottleneck"))
    )


def daily_signal_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC day and signal kind, with weekday (0 = Sunday) and first and last event time."""
    day = F.to_date(F.timestamp_millis(F.col("timestamp_ms")))
    return (
        df.filter(F.col("timestamp_ms").isNotNull())
        .groupBy(day.alias("day"), "signal_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp_ms").alias("_first"),
            F.max("timestamp_ms").alias("_last"),
        )
        .select(
            "day",
            (F.dayofweek("day") - 1).cast("long").alias("weekday"),
            "signal_type",
            "rows",
            F.timestamp_millis("_first").alias("first_at"),
            F.timestamp_millis("_last").alias("last_at"),
        )
    )


def metric_name_sets(df: DataFrame) -> DataFrame:
    """Sorted metric names per experiment, their count and the expected gateway metrics it lacks."""
    names = (
        df.filter(
            (F.col("signal_type") == "metric") & F.col("experiment_id").isNotNull() & F.col("metric_name").isNotNull()
        )
        .select("experiment_id", "metric_name")
        .distinct()
        .groupBy("experiment_id")
        .agg(F.array_sort(F.collect_list("metric_name")).alias("names"))
    )
    expected = F.array(*[F.lit(n) for n in EXPECTED_GATEWAY_METRICS])
    return names.select(
        "experiment_id",
        "names",
        F.size("names").cast("long").alias("name_count"),
        F.array_contains("names", "gw_cpu_ratio").alias("has_gw_cpu"),
        F.array_sort(F.array_except(expected, F.col("names"))).alias("missing"),
    )


SCENARIO_PATTERN = r"^([0-9]+)-([0-9]+)gw-([0-9]+)wh-([0-9]+)init$"


def scenario_config(scenario: Column) -> tuple[Column, Column]:
    """Parse ``pods-Ngw-Nwh-Ninit`` into a struct of longs and a map; NULL for other names."""
    ok = scenario.rlike(SCENARIO_PATTERN)
    parts = [F.regexp_extract(scenario, SCENARIO_PATTERN, i).try_cast("long") for i in range(1, 5)]
    names = ["pods", "gw", "wh", "init"]
    config = F.when(ok, F.struct(*[p.alias(n) for p, n in zip(parts, names)]))
    params = F.when(ok, F.create_map(*[x for n, p in zip(names, parts) for x in (F.lit(n), p)]))
    return config, params


def scenario_config_struct(df: DataFrame) -> DataFrame:
    """Every distinct run scenario with its parsed configuration and run count."""
    runs = (
        df.filter((F.col("signal_type") == "experiment_result") & F.col("scenario").isNotNull())
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    config, params = scenario_config(F.col("scenario"))
    return runs.select("scenario", config.alias("config"), params.alias("params"), "runs")


def pseudonymize_pods(df: DataFrame) -> DataFrame:
    """Stable digests of every pod name (SHA-256, MD5, base64 of its UTF-8 bytes) with row counts."""
    pods = df.filter(F.col("pod").isNotNull()).groupBy("pod").agg(F.count(F.lit(1)).alias("rows"))
    return pods.select(
        "pod",
        F.sha2(F.col("pod"), 256).alias("sha256_hex"),
        F.md5(F.col("pod")).alias("md5_hex"),
        F.base64(F.encode(F.col("pod"), "UTF-8")).alias("b64"),
        "rows",
    )


def strip_blanks(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def workload_name(pod: Column) -> Column:
    """Workload of a pod name: without its last two '-'-separated parts when it has three or more."""
    parts = F.split(pod, "-")
    n = F.size(parts)
    return F.lower(F.when(n >= 3, F.array_join(F.slice(parts, 1, n - 2), "-")).otherwise(pod))


def pod_workload_names(df: DataFrame) -> DataFrame:
    """Rows, distinct pods and longest pod name per namespace and workload."""
    pods = df.filter(F.col("pod").isNotNull()).select("namespace", strip_blanks(F.col("pod")).alias("name"))
    return pods.groupBy("namespace", workload_name(F.col("name")).alias("workload")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("pods"),
        F.max(F.length("name")).cast("long").alias("max_name_len"),
    )


def message_signature(message: Column, width: int = 200) -> Column:
    """Mask digit runs as '#', collapse white space to one blank, trim, keep ``width`` characters."""
    masked = F.regexp_replace(F.regexp_replace(message, "[0-9]+", "#"), r"\s+", " ")
    return F.substring(F.btrim(masked, F.lit(" ")), 1, width)


def log_error_signatures(df: DataFrame) -> DataFrame:
    """Log messages grouped into signatures and levels, with counts and the longest message."""
    logs = df.filter((F.col("signal_type") == "log") & F.col("message").isNotNull())
    return logs.groupBy(message_signature(F.col("message")).alias("signature"), "level").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.length("message")).cast("long").alias("longest")
    )


def duration_log_histogram(df: DataFrame, column: str = "gw_request_duration_ms") -> DataFrame:
    """Requests per power-of-ten band of a millisecond column, with band bounds and mean log10.

    The band is found from the digit count, so powers of ten fall exactly on
    their own band; durations of 0 or less form band -1.
    """
    ms = F.col(column)
    band = F.when(ms >= 1, F.length(ms.cast("string")) - 1).otherwise(-1).cast("long")
    out = (
        df.filter(ms.isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("requests"), F.avg(F.when(ms >= 1, F.log10(ms))).alias("_mean"))
    )
    b = F.col("band")
    return out.select(
        "band",
        F.when(b >= 0, F.pow(F.lit(10.0), b)).alias("lower_ms"),
        F.when(b >= 0, F.pow(F.lit(10.0), b + 1)).alias("upper_ms"),
        "requests",
        F.when(b >= 0, F.round("_mean", 3)).alias("mean_log10"),
    )


def report_event_type_counts(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rows for each event type the reports name, 0 for types that never occur.

    The list is a fixed six-row table, so joining it to the counts is a
    broadcast of six rows.
    """
    listed = spark.createDataFrame([(t,) for t in REPORT_EVENT_TYPES], "event_type string")
    counts = (
        df.filter(F.col("event_type").isin(*REPORT_EVENT_TYPES))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        F.broadcast(listed)
        .join(counts, "event_type", "left")
        .select("event_type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


INTEGER_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def promote_raw_fields(df: DataFrame) -> DataFrame:
    """``trace_id`` and ``attempt`` promoted from the JSON text in ``raw`` to typed columns.

    Only rows whose ``raw`` is a JSON object with a ``trace_id`` member are
    kept; ``attempt`` is a long when it is a JSON integer, else NULL.
    """
    # In brackets, text after the object fails the parse or becomes a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("raw"), F.lit("]")))
    v = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    trace = F.try_variant_get(v, "$.trace_id", "variant")
    attempt = F.try_variant_get(v, "$.attempt", "variant")
    attempt_kind = F.schema_of_variant(attempt)
    kept = df.select("signal_type", "timestamp_ms", v.alias("_v"), trace.alias("_trace"), attempt.alias("_attempt"),
                     attempt_kind.alias("_attempt_kind"))
    kept = kept.filter(
        F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT") & F.col("_trace").isNotNull()
    )
    return kept.select(
        "signal_type",
        "timestamp_ms",
        F.try_variant_get("_trace", "$", "string").alias("trace_id"),
        F.when(F.col("_attempt_kind").isin(*INTEGER_VARIANT_TYPES), F.try_variant_get("_attempt", "$", "bigint"))
        .cast("long")
        .alias("attempt"),
    )


def kill_counts(df: DataFrame) -> DataFrame:
    """Subprocess kills per experiment, for experiments with at least one."""
    return (
        df.filter((F.col("event_type") == SUBPROCESS_KILL) & F.col("experiment_id").isNotNull())
        .groupBy("experiment_id")
        .agg(F.count(F.lit(1)).alias("kills"))
    )


def experiments_above_average_kills(df: DataFrame) -> DataFrame:
    """Experiments whose kill count exceeds the mean over experiments with any kill.

    The mean is a scalar subquery, evaluated once and inlined into the filter.
    """
    kills = kill_counts(df)
    avg_kills = kills.agg(F.avg("kills")).scalar()
    return kills.filter(F.col("kills") > avg_kills).select("experiment_id", "kills", avg_kills.alias("avg_kills"))


def minute_grid_gaps(df: DataFrame, experiment: str = DEFAULT_EXPERIMENT, width_ms: int = MINUTE_MS) -> DataFrame:
    """Every minute of one experiment's active span with its metric sample count, silent ones too.

    The grid is generated from the span's two ends (one row exploded into one
    row per minute, bounded by the span, not the data) and joined to the
    per-minute counts.
    """
    rows = for_experiment(df, experiment).filter(F.col("timestamp_ms").isNotNull())
    minute = (F.floor(F.col("timestamp_ms") / width_ms) * width_ms).cast("long")
    counts = rows.groupBy(minute.alias("minute")).agg(
        F.count_if(F.col("signal_type") == "metric").alias("samples")
    )
    span = counts.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.lit(width_ms).cast("long"))).alias("minute")
    )
    return (
        grid.join(counts, "minute", "left")
        .select("minute", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"))
        .withColumn("silent", F.col("samples") == 0)
    )


def cpu_threshold_grid(df: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """CPU samples above each threshold per experiment: one aggregate, then unpivoted."""
    thresholds = thresholds or CPU_THRESHOLDS
    samples = _cpu_samples(df).filter(F.col("experiment_id").isNotNull() & F.col("metric_value").isNotNull())
    v = F.col("metric_value")
    wide = samples.groupBy("experiment_id").agg(
        *[F.count_if(v > F.lit(t)).alias(f"_t{i}") for i, t in enumerate(thresholds)]
    )
    pairs = ", ".join(f"CAST({t!r} AS DOUBLE), _t{i}" for i, t in enumerate(thresholds))
    return wide.selectExpr("experiment_id", f"stack({len(thresholds)}, {pairs}) AS (threshold, above)").select(
        "experiment_id", "threshold", F.col("above").cast("long")
    )


def experiment_footprint(df: DataFrame) -> DataFrame:
    """Distinct pods, nodes, scenarios and clusters touched by each experiment."""
    return df.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pod").alias("pods"),
        F.count_distinct("node").alias("nodes"),
        F.count_distinct("scenario").alias("scenarios"),
        F.count_distinct("cluster").alias("clusters"),
    )


def signal_volume_cube(df: DataFrame) -> DataFrame:
    """Row counts by cluster and kind, with cluster subtotals and a grand total (a rollup)."""
    gid = F.grouping_id("cluster", "signal_type")
    return (
        df.rollup("cluster", "signal_type")
        .agg(F.count(F.lit(1)).alias("rows"), gid.alias("_gid"))
        .select(
            "cluster",
            "signal_type",
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("long").alias("level"),
            "rows",
        )
    )


def run_duration_regression(df: DataFrame) -> DataFrame:
    """Least-squares fit of run duration on requested pods per gateway replica count."""
    runs = df.filter(
        (F.col("signal_type") == "experiment_result")
        & F.col("pods_requested").isNotNull()
        & F.col("elapsed_ms").isNotNull()
        & F.col("gateway_replicas").isNotNull()
    )
    y, x = F.col("elapsed_ms").cast("double"), F.col("pods_requested").cast("double")
    stats = runs.groupBy("gateway_replicas").agg(
        F.count(F.lit(1)).alias("runs"),
        F.covar_pop(y, x).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    ).join(medians(runs, ["gateway_replicas"], "elapsed_ms", "median_ms"), "gateway_replicas")
    # Built from population moments with try_divide, so a constant input or a
    # single run gives NULL instead of a division-by-zero error.
    vx, vy, n = F.col("_vx"), F.col("_vy"), F.col("runs")
    slope = F.when(vx > 0, F.try_divide(F.col("_cxy"), vx))
    return stats.select(
        "gateway_replicas",
        "runs",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when((vx > 0) & (vy > 0), F.try_divide(F.col("_cxy"), F.sqrt(vx * vy))).alias("corr"),
        F.sqrt(F.try_divide(vy * n, n - 1)).alias("stddev_ms"),
        "median_ms",
    )


def approx_gateway_p99(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p99 gateway request time per operation; rank error about 1/accuracy."""
    ms = F.col("gw_request_duration_ms")
    q = F.percentile_approx(ms, [0.5, 0.99], accuracy)
    return (
        df.filter(ms.isNotNull())
        .groupBy("gw_operation")
        .agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
        .select("gw_operation", "count", F.col("_q")[0].alias("approx_p50_ms"), F.col("_q")[1].alias("approx_p99_ms"))
    )


def approx_pod_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pods per experiment (relative standard deviation ``rsd``)."""
    return df.groupBy("experiment_id").agg(F.approx_count_distinct("pod", rsd).alias("approx_pods"))


def scenario_sequences(df: DataFrame) -> DataFrame:
    """Per experiment: scenarios in order of first appearance, and its first and last event types."""
    timed = df.filter(F.col("experiment_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    firsts = (
        timed.filter(F.col("scenario").isNotNull())
        .groupBy("experiment_id", "scenario")
        .agg(F.min("timestamp_ms").alias("_t"))
        .groupBy("experiment_id")
        .agg(F.array_sort(F.collect_list(F.struct("_t", "scenario"))).alias("_seq"))
        .select("experiment_id", F.transform("_seq", lambda s: s["scenario"]).alias("scenarios"))
    )
    typed = F.when(F.col("event_type").isNotNull(), F.struct("timestamp_ms", "event_type"))
    typed_last = F.when(F.col("event_type").isNotNull(), F.struct((-F.col("timestamp_ms")).alias("t"), "event_type"))
    events = timed.groupBy("experiment_id").agg(
        F.min(typed)["event_type"].alias("first_event"),
        F.min(typed_last)["event_type"].alias("last_event"),
    )
    scen = F.coalesce(F.col("scenarios"), F.array().cast("array<string>"))
    return events.join(firsts, "experiment_id", "left").select(
        "experiment_id",
        scen.alias("scenarios"),
        F.array_join(scen, ", ").alias("scenario_list"),
        "first_event",
        "last_event",
    )


def experiment_health_flags(df: DataFrame) -> DataFrame:
    """Yes-or-no health flags per experiment and a bit mask of HTTP error classes."""
    flow_verdict = F.when((F.col("signal_type") == "flow") & F.col("verdict").isNotNull(), F.col("verdict") == "FORWARDED")
    code = F.col("http_code")
    bit = F.when(code.between(400, 499), 1).when(code.between(500, 599), 2).when(code.isNotNull(), 4)
    return (
        df.filter(F.col("experiment_id").isNotNull())
        .groupBy("experiment_id")
        .agg(
            F.bool_and(flow_verdict).alias("all_forwarded"),
            F.coalesce(F.bool_or(F.col("restart_count") > 0), F.lit(False)).alias("any_restart"),
            F.coalesce(F.bool_or(is_cpu_metric() & (F.col("metric_value") > 0.8)), F.lit(False)).alias("any_saturation"),
            F.coalesce(F.bit_or(bit), F.lit(0)).cast("long").alias("http_mask"),
        )
    )


def run_speed_distribution(df: DataFrame) -> DataFrame:
    """Row number, dense rank, percent rank, cumulative share and quartile of each run's duration."""
    runs = df.filter((F.col("signal_type") == "experiment_result") & F.col("elapsed_ms").isNotNull())
    by_value = ["pods_requested", "elapsed_ms"]
    places = value_places(runs, ["pods_requested"], "elapsed_ms").withColumnRenamed("copies", "tied")
    # Numbering and quartiles break ties by experiment and scenario, so that
    # reruns number rows the same way. Rows equal in all four follow each other.
    equal = runs.groupBy(*by_value, "experiment_id", "scenario").agg(F.count(F.lit(1)).alias("copies"))
    names = [F.col("experiment_id").asc_nulls_last(), F.col("scenario").asc_nulls_last()]
    within = running(equal, by_value, names, F.col("experiment_id"), {"up_to": ("sum", "copies")})
    placed = each_copy(join_equal(within, places, by_value), "copies", "copy")
    numbered = placed.withColumn("row_num", F.expr("below + up_to - copies + copy"))
    # The first rows % 4 quartiles hold one row more than the others.
    small, larger = "greatest(rows div 4, 1)", "(rows % 4) * (rows div 4 + 1)"
    quartile = f"""case when row_num <= {larger} then (row_num - 1) div (rows div 4 + 1) + 1
        else rows % 4 + (row_num - 1 - {larger}) div {small} + 1 end"""
    return numbered.select(
        "experiment_id",
        "scenario",
        "pods_requested",
        "elapsed_ms",
        "row_num",
        (F.col("values_below") + 1).alias("dense_rank"),
        F.expr("if(rows > 1, below / greatest(rows - 1, 1), 0D)").alias("pct_rank"),
        F.expr("(below + tied) / rows").alias("cume"),
        F.expr(quartile).alias("quartile"),
    )


def rolling_cpu(df: DataFrame, last_n: int = 5, range_ms: int = MINUTE_MS, bin_ms: int = DAY_MS) -> DataFrame:
    """Mean of the last five samples and of the trailing minute, per pod and CPU metric.

    Exact repeats are collapsed first. Each pod's samples are split into
    time bins with the rows the frames reach across a bin edge copied in
    (``operators.sequence``), so a pod with a huge share of samples still
    spreads over many tasks.
    """
    samples = (
        _cpu_samples(df)
        .filter(
            F.col("experiment_id").isNotNull()
            & F.col("pod").isNotNull()
            & F.col("timestamp_ms").isNotNull()
            & F.col("metric_value").isNotNull()
            & ~F.isnan(F.col("metric_value"))
        )
        .dropDuplicates()
        .select("experiment_id", "pod", "metric_name", "timestamp_ms", "metric_value")
    )
    keys = ["experiment_id", "pod", "metric_name"]
    split = with_halo(samples, keys, "timestamp_ms", ["timestamp_ms", "metric_value"], bin_ms,
                      rows_before=last_n - 1, ms_before=range_ms)
    part = [*keys, "_bin"]
    by_rows = Window.partitionBy(*part).orderBy("timestamp_ms", "metric_value").rowsBetween(-(last_n - 1), 0)
    by_time = Window.partitionBy(*part).orderBy("timestamp_ms").rangeBetween(-range_ms, 0)
    return split.select(
        *keys,
        "timestamp_ms",
        "metric_value",
        "_halo",
        F.avg("metric_value").over(by_rows).alias("avg_last5"),
        F.avg("metric_value").over(by_time).alias("avg_1min"),
    ).filter(~F.col("_halo")).drop("_halo")


def poll_tick_deltas(df: DataFrame, bin_ms: int = DAY_MS) -> DataFrame:
    """Change in running pods and time since the previous poll tick of each scenario.

    Scenarios are split into time bins with one neighbouring tick copied in
    on each side, so a long scenario does not sit in one task.
    """
    ticks = (
        df.filter(
            (F.col("event_type") == POLL_TICK)
            & F.col("experiment_id").isNotNull()
            & F.col("scenario").isNotNull()
            & F.col("timestamp_ms").isNotNull()
        )
        .dropDuplicates()
        .select("experiment_id", "scenario", "timestamp_ms", "running")
    )
    keys = ["experiment_id", "scenario"]
    split = with_halo(ticks, keys, "timestamp_ms", ["timestamp_ms", "running"], bin_ms, rows_before=1, rows_after=1)
    w = Window.partitionBy(*keys, "_bin").orderBy("timestamp_ms", F.col("running").asc_nulls_last())
    prev_running = F.lag("running").over(w)
    prev_ms = F.lag("timestamp_ms").over(w)
    return split.select(
        "experiment_id",
        "scenario",
        "timestamp_ms",
        "running",
        prev_running.alias("prev_running"),
        (F.col("running") - prev_running).alias("running_delta"),
        (F.col("timestamp_ms") - prev_ms).alias("gap_ms"),
        F.lead("timestamp_ms").over(w).alias("next_ms"),
        "_halo",
    ).filter(~F.col("_halo")).drop("_halo")


def last_poll_per_scenario(df: DataFrame) -> DataFrame:
    """The latest poll tick of every experiment and scenario.

    A max over a struct picks the row by time, then running, injected, elapsed
    and rate (NULLs lowest); it is a plain aggregate, so partial aggregation
    keeps one candidate per group and task before the shuffle.
    """
    fields = ["timestamp_ms", "running", "injected", "elapsed_ms", "injection_rate_pct"]
    latest = (
        df.filter((F.col("event_type") == POLL_TICK) & F.col("timestamp_ms").isNotNull())
        .groupBy("experiment_id", "scenario")
        .agg(F.max(F.struct(*fields)).alias("_last"))
    )
    return latest.select("experiment_id", "scenario", *[F.col("_last")[f].alias(f) for f in fields])


def scenarios_in_both(df: DataFrame, a: str = DEFAULT_EXPERIMENT, b: str = DEFAULT_EXPERIMENT + " ") -> DataFrame:
    """Scenarios with a completed burst in both experiments."""
    done = df.filter((F.col("event_type") == BURST_COMPLETE) & F.col("scenario").isNotNull())
    return (
        for_experiment(done, a).select("scenario").intersect(for_experiment(done, b).select("scenario"))
    )


def new_drop_paths(df: DataFrame, split_ms: int = SECOND_HALF_START_MS) -> DataFrame:
    """Pod-to-pod paths that dropped flows after the split but never before it.

    Paths compare NULL-safely, since a NULL pod is a value here.
    """
    drops = df.filter(
        (F.col("signal_type") == "flow") & (F.col("verdict") == DROPPED) & F.col("timestamp_ms").isNotNull()
    ).select("src_pod", "dst_pod", "timestamp_ms")
    before = drops.filter(F.col("timestamp_ms") < split_ms).select("src_pod", "dst_pod").distinct()
    after = (
        drops.filter(F.col("timestamp_ms") >= split_ms)
        .groupBy("src_pod", "dst_pod")
        .agg(F.count(F.lit(1)).alias("drops"))
    )
    b = before.select(F.col("src_pod").alias("b_src"), F.col("dst_pod").alias("b_dst"))
    cond = F.col("src_pod").eqNullSafe(F.col("b_src")) & F.col("dst_pod").eqNullSafe(F.col("b_dst"))
    return after.join(b, cond, "left_anti")


def tool_usage(query_log: DataFrame) -> DataFrame:
    """Daily requests, errors, timeouts, cancellations and rows returned per report tool."""
    status = F.col("status")
    return query_log.groupBy(F.to_date("started_at").alias("day"), "tool").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "error").alias("errors"),
        F.count_if(status == "timeout").alias("timeouts"),
        F.count_if(status == "cancelled").alias("cancelled"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("long").alias("rows_returned"),
    )


EXPERIMENT_RESULT_COLUMNS = [
    "experiment_id",
    "scenario",
    "pods_requested",
    "running",
    "elapsed_ms",
    "injection_rate",
    "gateway_replicas",
    "webhook_replicas",
]


def define_experiment_results_view(df: DataFrame, name: str = "experiment_results") -> DataFrame:
    """Register (or replace) a view of run results that later SQL uses like a table."""
    df.filter(F.col("signal_type") == "experiment_result").select(*EXPERIMENT_RESULT_COLUMNS).createOrReplaceTempView(
        name
    )
    return df.sparkSession.table(name)


def connectivity_outages(df: DataFrame, bin_ms: int = DAY_MS) -> DataFrame:
    """Outages per experiment from connectivity lost and resumed events of each pod.

    Within a pod, events go in time order with a loss before a resume at the
    same time. A loss directly followed by a resume is an outage; a loss
    followed by another loss or by nothing is open; other resumes are ignored.
    Exact repeats count once.
    """
    ev = (
        df.filter(
            F.col("event_type").isin(CONNECTIVITY_LOST, CONNECTIVITY_RESUMED)
            & F.col("experiment_id").isNotNull()
            & F.col("pod").isNotNull()
            & F.col("timestamp_ms").isNotNull()
        )
        .dropDuplicates()
        .select("experiment_id", "pod", "timestamp_ms", "event_type")
    )
    ev = ev.withColumn("_resume", (F.col("event_type") == CONNECTIVITY_RESUMED).cast("int"))
    # Pods are split into time bins with the next event copied in, so a
    # pod that flaps all month does not sit in one task.
    split = with_halo(ev, ["experiment_id", "pod"], "timestamp_ms", ["timestamp_ms", "_resume"], bin_ms, rows_after=1)
    w = Window.partitionBy("experiment_id", "pod", "_bin").orderBy("timestamp_ms", "_resume")
    losses = split.select(
        "experiment_id",
        "timestamp_ms",
        "event_type",
        "_halo",
        F.lead("event_type").over(w).alias("_next"),
        F.lead("timestamp_ms").over(w).alias("_next_ms"),
    ).filter((F.col("event_type") == CONNECTIVITY_LOST) & ~F.col("_halo"))
    closed = F.coalesce(F.col("_next") == CONNECTIVITY_RESUMED, F.lit(False))
    return losses.groupBy("experiment_id").agg(
        F.count_if(closed).alias("outages"),
        F.coalesce(F.sum(F.when(closed, F.col("_next_ms") - F.col("timestamp_ms"))), F.lit(0)).cast("long").alias("down_ms"),
        F.count_if(~closed).alias("open_losses"),
    )


def signal_kind_counts(df: DataFrame) -> DataFrame:
    """Rows per non-NULL signal kind, named as the per-kind view ``events_<kind>``."""
    return (
        df.filter(F.col("signal_type").isNotNull())
        .groupBy("signal_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.concat(F.lit("events_"), F.col("signal_type")).alias("view_name"), "row_count")
    )


def burst_ramp_times(df: DataFrame, share: float = 0.9) -> DataFrame:
    """Per experiment and scenario: when poll ticks started, when running pods first reached
    ``share`` of the scenario's peak, and how long that took.

    Two aggregates joined on the group (the peak, then the first tick at or
    above the mark); both collapse map-side, so a long scenario costs one
    pass over its ticks.
    """
    ticks = df.filter(
        (F.col("event_type") == POLL_TICK) & F.col("experiment_id").isNotNull() & F.col("timestamp_ms").isNotNull()
    ).select("experiment_id", "scenario", "timestamp_ms", "running")
    keys = ["experiment_id", "scenario"]
    peaks = ticks.groupBy(*keys).agg(
        F.min("timestamp_ms").alias("first_tick_ms"), F.max("running").alias("peak_running"), F.count(F.lit(1)).alias("ticks")
    )
    # NULL scenarios are a group of their own, so the joins compare NULL-safely.
    marks = peaks.select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("peak_running") * F.lit(share)).cast("long").alias("_mark"))
    same = F.col("experiment_id").eqNullSafe(F.col("_experiment_id")) & F.col("scenario").eqNullSafe(F.col("_scenario"))
    reached = (
        ticks.join(marks, same)
        .filter(F.col("running") >= F.col("_mark"))
        .groupBy(F.col("_experiment_id"), F.col("_scenario"))
        .agg(F.min("timestamp_ms").alias("reached_ms"))
    )
    return peaks.join(reached, same, "left").select(
        *keys, "ticks", "peak_running", "first_tick_ms", "reached_ms",
        (F.col("reached_ms") - F.col("first_tick_ms")).alias("ramp_ms"),
    )


def network_aggregates(df: DataFrame) -> DataFrame:
    """Gold: network flows between workloads per experiment and scenario, with drops, HTTP errors and secrets traffic."""
    source, destination = (workload_name(strip_blanks(F.col(c))) for c in ("src_pod", "dst_pod"))
    return (
        df.filter(F.col("signal_type") == "flow")
        .groupBy("experiment_id", "scenario", source.alias("source"), destination.alias("destination"), "protocol")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("verdict") == DROPPED).alias("dropped"),
            F.count_if(F.col("http_code") >= 400).alias("http_errors"),
            F.count_if("akeyless_flow").alias("secrets_flows"),
        )
    )


def scenario_history(df: DataFrame, bin_ms: int = DAY_MS) -> DataFrame:
    """Each scenario's experiments in order of their start, each compared with the one before.

    The verdict follows ``experiment_diff``: more than one point of injection
    rate makes a difference. A scenario that every experiment runs is split into
    time bins, each with the last experiment before it copied in.
    """
    bursts = df.filter(
        (F.col("event_type") == BURST_COMPLETE)
        & F.col("experiment_id").isNotNull()
        & F.col("scenario").isNotNull()
        & F.col("timestamp_ms").isNotNull()
    )
    rate = F.col("injection_rate_pct")
    tried = bursts.groupBy("scenario", "experiment_id").agg(
        F.min("timestamp_ms").alias("started_ms"),
        F.count(F.lit(1)).alias("bursts"),
        F.max(F.when(~F.isnan(rate), rate)).alias("rate"),
        F.max("elapsed_ms").alias("duration_ms"),
    )
    split = with_halo(tried, ["scenario"], "started_ms", ["started_ms", "experiment_id"], bin_ms, rows_before=1)
    before = Window.partitionBy("scenario", "_bin").orderBy("started_ms", "experiment_id")
    compared = split.select("*", F.lag(F.struct("experiment_id", "rate", "duration_ms")).over(before).alias("previous"))
    gained = F.col("rate") - F.col("previous.rate")
    verdict = F.when(F.col("rate") > F.col("previous.rate") + 1, "BETTER").when(F.col("rate") < F.col("previous.rate") - 1, "WORSE")
    return compared.filter(~F.col("_halo")).select(
        *tried.columns,
        F.col("previous.experiment_id").alias("previous_experiment"),
        gained.alias("rate_delta"),
        (F.col("duration_ms") - F.col("previous.duration_ms")).alias("ms_delta"),
        F.when(F.col("previous").isNotNull(), verdict.otherwise("SAME")).alias("verdict"),
    )


def cpu_over_last_scrapes(df: DataFrame, scrapes: int = 3, bin_ms: int = DAY_MS) -> DataFrame:
    """Mean and peak CPU of an experiment's pods over its latest sampling times, however far apart those are.

    Every sample of the last ``scrapes`` distinct times counts, so neither the
    number of pods nor a gap in sampling changes how far back a row looks. Samples are
    added up by time first: a frame over groups of equal times is then one over rows.
    """
    keys = ["experiment_id", "metric_name"]
    samples = _cpu_samples(df).filter("experiment_id is not null and timestamp_ms is not null and not isnan(metric_value) and metric_value is not null")
    by_time = samples.groupBy(*keys, "timestamp_ms").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("metric_value").alias("total"), F.max("metric_value").alias("highest")
    )
    split = with_halo(by_time, keys, "timestamp_ms", ["timestamp_ms"], bin_ms, rows_before=scrapes - 1)
    latest = Window.partitionBy(*keys, "_bin").orderBy("timestamp_ms").rowsBetween(-(scrapes - 1), 0)
    return split.select(
        *keys,
        "timestamp_ms",
        "samples",
        (F.sum("total").over(latest) / F.sum("samples").over(latest)).alias("mean_cpu"),
        F.max("highest").over(latest).alias("peak_cpu"),
        "_halo",
    ).filter(~F.col("_halo")).drop("_halo")
