"""Windows over time-binned keys with halo rows equal the same windows over whole keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from signal_lake.operators.sequence import with_halo

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(-20, 40), st.integers(0, 5)), min_size=0, max_size=25
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _windows(df, part):
    by_rows = Window.partitionBy(*part).orderBy("t", "v").rowsBetween(-3, 0)
    by_time = Window.partitionBy(*part).orderBy("t").rangeBetween(-4, 0)
    ordered = Window.partitionBy(*part).orderBy("t", "v")
    return [
        F.avg("v").over(by_rows).alias("avg_rows"),
        F.avg("v").over(by_time).alias("avg_time"),
        F.lag("t").over(ordered).alias("prev_t"),
        F.lead("t").over(ordered).alias("next_t"),
    ]


@SETTINGS
@given(data=rows, bin_ms=st.sampled_from([5, 7, 50]))
def test_binned_windows_equal_whole_key_windows(spark, data, bin_ms):
    # Distinct (k, t, v) rows, so that ties in the window order are identical rows.
    df = spark.createDataFrame(sorted(set(data)), "k string, t long, v long")
    whole = df.select("k", "t", "v", *_windows(df, ["k"]))
    split = with_halo(df, ["k"], "t", ["t", "v"], bin_ms, rows_before=3, rows_after=1, ms_before=4)
    binned = split.select("k", "t", "v", "_halo", *_windows(split, ["k", "_bin"])).filter(~F.col("_halo")).drop("_halo")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, binned.collect()))
