"""Ranks, medians and running totals equal plain versions, however the keys are cut."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from signal_lake.operators.ranking import each_copy, medians, value_places
from signal_lake.operators.running import running
from signal_lake.plans import configurations, restarts
from signal_lake.schema import conform


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_share_ties_and_take_null_as_a_key(spark, width):
    rng = random.Random(width)
    rows = [(rng.choice(["a", "a", None]), rng.choice([None, *range(-20, 20)]), rng.choice([None, 1, 5])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    totals = {"up_to": ("sum", "v"), "highest": ("max", "v")}
    got = running(df, ["k"], [F.col("t").asc_nulls_last()], F.expr(f"t div {width}"), totals).collect()
    place = lambda t: (t is None, t or 0)
    wanted = []
    for k, t, v in rows:
        upto = [x for key, time, x in rows if key == k and place(time) <= place(t) and x is not None]
        everything = [x for key, _, x in rows if key == k and x is not None]
        wanted.append((k, t, v, sum(upto) if upto else None, max(upto, default=None), sum(everything), max(everything)))
    assert sorted(map(str, wanted)) == sorted(str((r.k, r.t, r.v, r.up_to, r.highest, r.up_to_all, r.highest_all)) for r in got)


def test_places_and_medians_with_ties_and_nulls(spark):
    rows = [("a", 5), ("a", 5), ("a", 300_000), ("a", None), ("a", -2), (None, 1), (None, 4), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    places = {(r.k, r.v): (r.copies, r.below, r.values_below, r["rows"]) for r in value_places(df, ["k"], "v").collect()}
    assert places == {
        ("a", -2): (1, 0, 0, 5), ("a", 5): (2, 1, 1, 5), ("a", 300_000): (1, 3, 2, 5), ("a", None): (1, 4, 3, 5),
        (None, 1): (1, 0, 0, 2), (None, 4): (1, 1, 1, 2), ("b", None): (1, 0, 0, 1),
    }
    assert {r.k: r.median for r in medians(df, ["k"], "v").collect()} == {"a": median([5, 5, 300_000, -2]), None: 2.5}


def test_each_copy_is_numbered_once_across_blocks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, n long")
    got = sorted((r.k, r.i) for r in each_copy(df, "n", "i", block=3).collect())
    assert got == [("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 4)]


@pytest.mark.parametrize("bin_ms", [10, 3_600_000])
def test_restarts_equal_a_plain_loop(spark, bin_ms):
    rng = random.Random(3)
    rows = [("e", 0, None, None, "POLL_TICK", "began days before")]
    for _ in range(300):
        event, restarted = rng.choice([("POLL_TICK", None), (None, 2), (None, 1), ("POLL_TICK", 3), (None, 0)])
        rows.append((rng.choice(["e", "f", None]), rng.choice([None, *range(500, 900, 9)]), rng.choice(["p", "q", None]), restarted, event, rng.choice([None, None, "s", "r"])))
    rows += rows[:40]
    events = conform(spark.createDataFrame(rows, "experiment_id string, timestamp_ms long, pod string, restart_count long, event_type string, scenario string"))
    taken = [r for r in rows if r[3] and r[2] and r[1] is not None]
    wanted = []
    for experiment, time, pod, count, _, scenario in taken:
        so_far = sum(r[3] for r in taken if (r[0], r[2]) == (experiment, pod) and r[1] <= time)
        ticks = [r for r in rows if experiment and r[0] == experiment and r[4] == "POLL_TICK" and r[5] and r[1] is not None and r[1] <= time]
        latest = min((r[5] for r in ticks if r[1] == max(t[1] for t in ticks)), default=None)
        wanted.append((experiment, pod, time, count, so_far, scenario or latest))
    got = restarts.pod_restart_timeline(events, bin_ms).collect()
    assert sorted(str(tuple(r)) for r in got) == sorted(map(str, wanted))


@pytest.mark.parametrize("splits", [1, 5])
def test_best_configurations_equal_comparing_all_pairs(spark, splits):
    rng = random.Random(splits)
    rows = [("experiment_result", rng.choice([99.0, 100.0, 100.0, 98.0, float("nan"), None]), rng.choice([10, 10, 20, 0, None]),
             rng.randint(0, 12), rng.randint(1, 12), rng.choice([0, None, *range(40, 90)])) for _ in range(500)]
    rows += rows[:50]
    events = conform(spark.createDataFrame(rows, "signal_type string, injection_rate double, pods_requested long, gateway_replicas long, webhook_replicas long, elapsed_ms long"))
    runs = [r[2:] for r in rows if r[1] in (99.0, 100.0) and all(r[2:])]
    best = {c: min(r[3] for r in runs if r[:3] == c) for c in {r[:3] for r in runs}}
    beats = lambda a, b: a != b and a[0] == b[0] and a[1] <= b[1] and a[2] <= b[2] and best[a] <= best[b]
    wanted = {(*c, best[c], sum(r[:3] == c for r in runs)) for c in best if not any(beats(a, c) for a in best)}
    got = [tuple(r) for r in configurations.best_run_configs(events, splits).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted and len(wanted) > 5
