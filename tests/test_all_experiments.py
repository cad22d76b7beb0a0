"""Reports of all experiments equal the single ones; incidents equal a plain loop over the signals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signal_lake import jobs
from signal_lake.operators.ranking import near_start
from signal_lake.plans import incidents, reports
from signal_lake.schema import conform

SINGLE = {
    "timeline": reports.timeline, "burst_summary": reports.burst_summary, "bottlenecks": reports.bottleneck_rank,
    "phases": reports.phase_breakdown, "flows": reports.flow_summary, "predict": reports.prediction_accuracy,
}


def plain_incidents(rows, gap):
    """Incidents of (experiment, time, pod, event type, restarts) rows, one signal after the other."""
    found = {}
    for experiment in {r[0] for r in rows} - {None}:
        open_ = None
        for _, time, pod, event, restarts in sorted((r for r in rows if r[0] == experiment and r[1] is not None), key=lambda r: r[1]):
            kill, lost, restarts = event == "subprocess_kill", event == "connectivity_lost", restarts or 0
            if not (kill or lost or restarts > 0):
                continue
            if open_ is None or time - open_["ended"] > gap:
                open_ = found[experiment, time] = {"ended": time, "kills": 0, "lost": 0, "restarts": 0, "pods": set(), "first": 9}
            open_["ended"] = time
            open_["kills"] += kill
            open_["lost"] += lost
            open_["restarts"] += max(restarts, 0)
            open_["pods"] |= {pod} - {None}
            if (experiment, time) in found:
                open_["first"] = min(open_["first"], 2 if kill else 3 if lost else 5)
    return {k: (v["ended"], v["kills"], v["lost"], v["restarts"], len(v["pods"]), v["first"]) for k, v in found.items()}


@pytest.mark.parametrize("bin_ms", [50, 1000])
def test_incidents_equal_a_plain_loop(spark, bin_ms):
    rng = random.Random(bin_ms)
    kinds = ["subprocess_kill", "connectivity_lost", "POLL_TICK", None]
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(0, 9000, 7)]), rng.choice(["p", "q", None]), rng.choice(kinds), rng.choice([None, 0, 0, 3])) for _ in range(400)]
    events = conform(spark.createDataFrame(rows + rows[:30], "experiment_id string, timestamp_ms long, pod string, event_type string, restart_count long"))
    ranks = {name: rank for rank, name, _ in reports.BOTTLENECKS}
    found = incidents.incident_windows(events, gap_ms=40, bin_ms=bin_ms).collect()
    got = {(r.experiment_id, r.started_ms): (r.ended_ms, r.kills, r.connectivity, r.restarts, r.pods, ranks[r.first_cause]) for r in found}
    assert len(found) == len(got) > 20
    assert got == plain_incidents(rows + rows[:30], 40)


def test_incidents_add_up_to_the_scorecard(spark, sf_small):
    events = jobs.telemetry(spark, sf_small)
    timed = events.where("experiment_id is not null and timestamp_ms is not null").groupBy("experiment_id").agg(*reports.bottleneck_evidence())
    wanted = {tuple(r) for r in timed.collect() if any(r[1:])}
    sums = jobs.incident_windows(spark, sf_small).groupBy("experiment_id").agg(*[F.sum(c) for c in reports.EVIDENCE_COLUMNS])
    assert {tuple(r) for r in sums.collect()} == wanted


def test_only_rows_near_the_start_of_each_group_are_kept(spark):
    rows = [("long", f"{i:03}") for i in range(500)] + [("long", None)] + [("short", "001"), ("short", None)] + [("untimed", None)] * 3
    kept = near_start(spark.createDataFrame(rows, "name string, time string"), "name", F.substring("time", 1, 2), 15).collect()
    assert Counter(r.name for r in kept) == {"long": 20, "short": 2, "untimed": 3}
    assert max(r.time for r in kept if r.name == "long") == "019"
