"""Temporal joins against brute force on small, awkward inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signal_lake.operators.temporal import asof_join, interval_join, tolerance_join

times = st.one_of(st.none(), st.integers(min_value=-30, max_value=30))
keys = st.sampled_from(["a", "b", None])
rows = st.lists(st.tuples(keys, times, st.integers(0, 3)), max_size=12)


def _brute_interval(left, right, before, after):
    out = []
    for lk, lt, lv in left:
        for rk, rt, rv in right:
            if lk is None or rk is None or lt is None or rt is None or lk != rk:
                continue
            if lt - before <= rt <= lt + after:
                out.append((lk, lt, lv, rt, rv))
    return sorted(out)


def _frames(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, lt long, lv long")
    r_df = spark.createDataFrame(right, "k string, rt long, rv long")
    return l_df, r_df


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_one_sided_asof_across_a_bin_edge(spark):
    # A match one step across a bin boundary, in each direction.
    l_df, r_df = _frames(spark, [("a", -11, 0), ("a", 5, 1)], [("a", -10, 0), ("a", 4, 1)])
    fwd = sorted(tuple(r) for r in asof_join(l_df, r_df, "lt", "rt", 1, ["k"], "forward", bin_ms=1).collect())
    assert fwd == [("a", -11, 0, -10, 0)]
    bwd = sorted(tuple(r) for r in asof_join(l_df, r_df, "lt", "rt", 1, ["k"], "backward", bin_ms=1).collect())
    assert bwd == [("a", 5, 1, 4, 1)]


@SETTINGS
@given(left=rows, right=rows, before=st.integers(0, 7), after=st.integers(0, 7))
def test_interval_join_equals_brute_force(spark, left, right, before, after):
    l_df, r_df = _frames(spark, left, right)
    got = sorted(tuple(r) for r in interval_join(l_df, r_df, "lt", "rt", before, after, ["k"]).collect())
    assert got == _brute_interval(left, right, before, after)


@SETTINGS
@given(left=rows, right=rows, tol=st.integers(0, 6))
def test_tolerance_join_equals_brute_force(spark, left, right, tol):
    l_df, r_df = _frames(spark, left, right)
    got = sorted(tuple(r) for r in tolerance_join(l_df, r_df, "lt", "rt", tol, ["k"]).collect())
    assert got == _brute_interval(left, right, tol, tol)


def _brute_asof(left, right, tol, direction):
    out = []
    for lk, lt, lv in left:
        best = None
        for rk, rt, rv in right:
            if lk is None or rk is None or lt is None or rt is None or lk != rk:
                continue
            gap = rt - lt
            if abs(gap) > tol:
                continue
            if direction == "backward" and gap > 0:
                continue
            if direction == "forward" and gap < 0:
                continue
            key = (abs(gap), rt)
            if best is None or key < best[0]:
                best = (key, rt)
        if best is not None:
            out.append((lk, lt, lv, best[1]))
    return sorted(out)


@SETTINGS
@given(left=rows, right=rows, tol=st.integers(0, 8), direction=st.sampled_from(["nearest", "backward", "forward"]),
       bin_ms=st.sampled_from([1, 3, 10, 100]))
def test_asof_join_equals_brute_force(spark, left, right, tol, direction, bin_ms):
    l_df, r_df = _frames(spark, left, right)
    res = asof_join(l_df, r_df, "lt", "rt", tol, ["k"], direction, bin_ms=bin_ms)
    got = sorted((r["k"], r["lt"], r["lv"], r["rt"]) for r in res.collect())
    assert got == _brute_asof(left, right, tol, direction)


def test_joins_plan_without_nested_loop(spark):
    l_df, r_df = _frames(spark, [("a", 1, 0)], [("a", 2, 0)])
    for df in (
        interval_join(l_df, r_df, "lt", "rt", 5, 0, ["k"]),
        tolerance_join(l_df, r_df.withColumnRenamed("k", "rk"), "lt", "rt", 5, []),
        asof_join(l_df, r_df.withColumnRenamed("k", "rk"), "lt", "rt", 5, []),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan
        assert "Python" not in plan
