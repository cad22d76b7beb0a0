"""Approximate aggregates stay within their stated error bounds."""

import math

from signal_lake import jobs
from signal_lake.sources.tables import read_signals


def test_approx_percentiles_within_one_percent_of_rank(spark, sf_mid):
    df = read_signals(spark, sf_mid).filter("gw_request_duration_ms IS NOT NULL")
    values = {}
    for r in df.select("gw_operation", "gw_request_duration_ms").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_gateway_p99(spark, sf_mid).collect():
        vals = sorted(values[row["gw_operation"]])
        n = len(vals)
        assert row["count"] == n
        for q, got in ((0.5, row["approx_p50_ms"]), (0.99, row["approx_p99_ms"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (row, q)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (row, q)


def test_approx_distinct_pods_within_five_percent(spark, sf_mid):
    df = read_signals(spark, sf_mid)
    exact = {}
    for r in df.select("experiment_id", "pod").collect():
        exact.setdefault(r[0], set())
        if r[1] is not None:
            exact[r[0]].add(r[1])
    rows = jobs.approx_pod_cardinality(spark, sf_mid).collect()
    assert {r["experiment_id"] for r in rows} == set(exact)
    within = 0
    for r in rows:
        n = len(exact[r["experiment_id"]])
        if n == 0:
            assert r["approx_pods"] == 0
            within += 1
        elif abs(r["approx_pods"] - n) <= 0.05 * n:
            within += 1
    assert within >= 0.95 * len(rows)
