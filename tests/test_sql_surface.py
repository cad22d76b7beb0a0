"""SQL access: table functions equal the reports, bad SQL raises, replay counts equal real report runs."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from signal_lake import jobs
from signal_lake.plans import replay, reports, sql_surface
from signal_lake.schema import conform
from signal_lake.sources.tables import read_signals
from tests.oracle import spark_rows


def _rows(df):
    return sorted(map(repr, spark_rows(df)[1]))


@pytest.fixture(scope="module")
def events(spark, sf_mid):
    df = read_signals(spark, sf_mid)
    sql_surface.register_tables(spark, df)
    return df


@pytest.mark.parametrize("name", sorted(sql_surface.TABLE_FUNCTIONS))
def test_table_function_equals_report(spark, events, name):
    params = sql_surface.TABLE_FUNCTIONS[name][0]
    if not params:
        via_sql = spark.sql(f"SELECT * FROM {name}()")
        direct = reports.REPORTS[name](events)
    elif name == "experiment_diff":
        via_sql = spark.sql("SELECT * FROM experiment_diff(:a, :b)", args={"a": "soak-gw-baseline", "b": "soak-gw-baseline "})
        direct = reports.experiment_diff(events)
    else:
        via_sql = spark.sql(f"SELECT * FROM {name}(:e)", args={"e": "soak-gw-baseline"})
        direct = reports.REPORTS[name](events)
    assert via_sql.columns == direct.columns
    assert _rows(via_sql) == _rows(direct)


def test_ids_with_quotes_and_dots_are_values(spark, events):
    assert spark.sql("SELECT * FROM burst_summary(:e)", args={"e": "it's.an-id"}).count() == 0


def test_bad_sql_and_unknown_tables_raise(spark, events):
    with pytest.raises(ParseException):
        sql_surface.run_sql(spark, "SELEC * FROM events")
    with pytest.raises(AnalysisException):
        sql_surface.run_sql(spark, "SELECT * FROM no_such_table")


def test_time_functions_in_user_sql(spark, events):
    row = sql_surface.run_sql(spark, "SELECT tumbling_window(-7000, 5000) AS t, asof_nearest(110, 100, 10) AS g").first()
    assert (row["t"], row["g"]) == (-5000, -10)


def test_replay_counts_equal_report_runs(spark, events):
    counts = {(r["experiment_id"], r["tool"]): r["rows"] for r in replay.report_row_counts(events).collect()}
    for exp in ["soak-gw-baseline", "soak-gw-baseline "]:
        expected = {
            "timeline": reports.timeline(events, exp).count(),
            "burst_summary": reports.burst_summary(events, exp).count(),
            "compare": reports.experiment_diff(events, exp, exp).count(),
            "bottlenecks": reports.bottleneck_rank(events, exp).count(),
            "phases": reports.phase_breakdown(events, exp).count(),
            "flows": reports.flow_summary(events, exp).count(),
            "predict": reports.prediction_accuracy(events, exp).count(),
        }
        for tool, n in expected.items():
            assert counts.get((exp, tool), 0) == n, (exp, tool)
    glob = {r["tool"]: r["rows"] for r in replay.global_row_counts(events).collect()}
    assert glob["configs"] == reports.config_comparison(events).count()
    assert glob["scaling"] == reports.scaling_formulas(events).count()


def test_replayed_comparisons_take_both_experiments(spark):
    bursts = {"a": ["s", "s", "t", None], "b": ["s", "s", "s", "u", None], "c": []}
    events = conform(spark.createDataFrame([(e, s, reports.BURST_COMPLETE) for e, names in bursts.items() for s in names], "experiment_id string, scenario string, event_type string"))
    asked = [("a", "b"), ("b", "a"), ("a", "a"), ("a", "c"), ("c", "b"), ("c", "c"), (None, "b"), ("a", None), ("a", "b")]
    log = spark.createDataFrame([(i, "compare", a, "ok", 8) for i, (a, _) in enumerate(asked)], "query_id long, tool string, experiment_id string, status string, rows_returned long")
    second = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(asked) if b], "query_id long, experiment_b string")
    found = {r.query_id: r.new_rows for r in replay.replay(log, second, events).collect()}
    assert found == {i: reports.experiment_diff(events, a or "none", b or "none").count() for i, (a, b) in enumerate(asked)}
    assert found[0] == 2 * 3 + 2 + 2


def test_report_tool_dispatch(spark, events):
    assert sql_surface.run_tool(spark, events, "phases", experiment="soak-gw-baseline").columns == [
        "scenario", "event_type", "duration_ms"]
    with pytest.raises(ValueError):
        sql_surface.run_tool(spark, events, "nope")


def test_reachability_equals_python_bfs(spark, sf_mid):
    df = read_signals(spark, sf_mid)
    edges = {
        (r[0], r[1])
        for r in df.filter("signal_type = 'flow' AND verdict = 'FORWARDED' AND src_pod IS NOT NULL AND dst_pod IS NOT NULL")
        .select("src_pod", "dst_pod").collect()
    }
    start = jobs.HOT_GATEWAY_POD
    best, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        nxt = {d for s, d in edges if s in frontier} - set(best)
        for n in nxt:
            best[n] = hops
        frontier = nxt
    got = {r["pod"]: r["hops"] for r in jobs.flow_reachability(spark, sf_mid).collect()}
    assert got == best
