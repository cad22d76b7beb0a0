"""Exact positional percentiles per group, without sorting whole groups.

Of the n values of a group sorted ascending and counted from 0, the value at
position ``n div 2`` is the p50 and the one at ``floor(0.99 n)`` the p99.
Spark's ``percentile_disc`` and ``median`` pick other positions (for 100 and
200 ms they give 100 and 150, where we want 200), so neither can stand in.

Plan: count rows per (group, value), a partial aggregate that collapses a hot
group to its distinct values before any shuffle; then a running sum over
the distinct values of each group finds the value whose position range
covers each wanted position. Work per group grows with its distinct values,
not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positional_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    positions: dict[str, tuple[int, int]],
) -> DataFrame:
    """Per group of ``keys``: ``count`` and, for each named fraction num/den, the value at
    position ``floor(n * num / den)`` (integer arithmetic, so no rounding drift), plus ``max``.

    NULL values are ignored; groups with no value give no row.
    """
    vals = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranged = vals.select(
        *keys,
        value,
        (F.sum("_c").over(w_run) - F.col("_c")).alias("_lo"),
        F.sum("_c").over(w_run).alias("_hi"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs: list[Column] = [F.first("_n").alias("count")]
    for name, (num, den) in positions.items():
        pos = F.expr(f"(_n * {int(num)}) div {int(den)}")
        hit = (F.col("_lo") <= pos) & (pos < F.col("_hi"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max"))
    return ranged.groupBy(*keys).agg(*aggs)


def latency_summary(df: DataFrame, keys: list[str], ms_column: str) -> DataFrame:
    """p50, p99 and maximum of a millisecond column in seconds, with a count, per group."""
    q = positional_quantiles(df, keys, ms_column, {"p50": (1, 2), "p99": (99, 100)})
    return q.select(
        *keys,
        F.col("count").cast("long"),
        (F.col("p50").cast("double") / 1000.0).alias("p50_secs"),
        (F.col("p99").cast("double") / 1000.0).alias("p99_secs"),
        (F.col("max").cast("double") / 1000.0).alias("max_secs"),
    )
