"""Time-range and as-of joins between two signal streams.

Spark plans a join on a time range with no equality as a nested loop, and a
join on an equality key alone puts a hot experiment into one task. Both
joins here add a time bin to the equality key:

* ``interval_join``: each right row goes to the one bin that holds its time;
  each left row goes to every bin its range touches (one or two, since bins
  are as wide as the range). An equi-join on keys and bin, then the exact
  range as a residual filter, yields each pair once.
* ``asof_join``: left and right rows are unioned within (keys, bin); a
  running ``last(ignorenulls)`` carries the latest right row forward and,
  over the reversed order, the next right row backward. Right rows near a
  bin edge are copied into the neighbouring bin so no candidate is lost.
  No pairs are ever materialized, only the two candidates per left row.

Times are epoch milliseconds (longs). Rows with a NULL key or time never
match. Repeated rows match once per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _bin_start(t: Column, width: int) -> Column:
    """Start of the bin of width ``width`` that holds ``t`` (floor, also for negative times)."""
    w = F.lit(width).cast("long")
    return t - F.pmod(t, w)


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    before_ms: int,
    after_ms: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """All (left, right) pairs with equal keys and ``l - before <= r <= l + after``.

    Column names other than ``keys`` must differ between the two sides. The
    result has the keys, then the left columns, then the right columns.
    """
    if before_ms < 0 or after_ms < 0:
        raise ValueError("before_ms and after_ms must not be negative")
    width = max(before_ms + after_ms, 1)
    lt, rt = F.col(left_time), F.col(right_time)
    lo, hi = lt - F.lit(before_ms), lt + F.lit(after_ms)
    l_side = left.filter(_not_null([*keys, left_time])).withColumn(
        "_bin", F.explode(F.sequence(_bin_start(lo, width), _bin_start(hi, width), F.lit(width).cast("long")))
    )
    r_side = right.filter(_not_null([*keys, right_time])).withColumn("_bin", _bin_start(rt, width))
    joined = l_side.join(r_side, [*keys, "_bin"], "inner").filter((rt >= lo) & (rt <= hi))
    l_cols = [c for c in left.columns if c not in keys]
    r_cols = [c for c in right.columns if c not in keys]
    return joined.select(*keys, *l_cols, *r_cols)


def tolerance_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance_ms: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """All pairs with equal keys and ``|r - l| <= tolerance`` (an interval join with equal bounds)."""
    return interval_join(left, right, left_time, right_time, tolerance_ms, tolerance_ms, keys)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    tolerance_ms: int,
    keys: Sequence[str] = (),
    direction: str = "nearest",
    bin_ms: int | None = None,
) -> DataFrame:
    """For each left row, the nearest right row with equal keys within the tolerance.

    ``direction`` is ``nearest`` (the smaller gap wins; on equal gaps the
    earlier right row wins), ``backward`` (latest right row at or before the
    left time) or ``forward`` (earliest at or after). Left rows without a
    match give no row. When several right rows share the winning time, any
    one of them is returned. The result has the keys, the left columns and
    the right columns.

    ``bin_ms`` sets the time bin that splits each key into independent
    sorts (default: an hour, at least twice the tolerance).
    """
    if direction not in ("nearest", "backward", "forward"):
        raise ValueError(f"unknown direction {direction!r}")
    tol = int(tolerance_ms)
    width = max(bin_ms or HOUR_MS, 2 * tol, 1)
    l_cols = [c for c in left.columns if c not in keys]
    r_cols = [c for c in right.columns if c not in keys]
    lt, rt = F.col(left_time), F.col(right_time)

    l_rows = left.filter(_not_null([*keys, left_time])).select(
        *keys,
        _bin_start(lt, width).alias("_bin"),
        lt.alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*l_cols).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*r_cols).alias("s")).schema["s"].dataType).alias("_r"),
    )
    # A right row r can serve left rows l with r - tol <= l <= r + tol
    # (nearest), r <= l <= r + tol (backward: r at or before l) or
    # r - tol <= l <= r (forward: r at or after l); it is copied into every
    # bin such a left row can fall into.
    reach_lo = rt - F.lit(tol if direction != "backward" else 0)
    reach_hi = rt + F.lit(tol if direction != "forward" else 0)
    r_rows = right.filter(_not_null([*keys, right_time])).select(
        *keys,
        F.explode(
            F.sequence(_bin_start(reach_lo, width), _bin_start(reach_hi, width), F.lit(width).cast("long"))
        ).alias("_bin"),
        rt.alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*l_cols).alias("s")).schema["s"].dataType).alias("_l"),
        F.struct(*r_cols).alias("_r"),
    )
    both = l_rows.unionByName(r_rows)
    part = [*keys, "_bin"]
    candidate = F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), F.col("_r").alias("r")))
    running = (Window.unboundedPreceding, Window.currentRow)
    w_prev = Window.partitionBy(*part).orderBy("_t", "_side").rowsBetween(*running)
    w_next = Window.partitionBy(*part).orderBy(F.col("_t").desc(), "_side").rowsBetween(*running)
    cols = [*keys, "_t", "_side", "_l"]
    if direction != "forward":
        cols.append(F.last(candidate, ignorenulls=True).over(w_prev).alias("_prev"))
    if direction != "backward":
        cols.append(F.last(candidate, ignorenulls=True).over(w_next).alias("_next"))
    marked = both.select(*cols).filter(F.col("_side") == 1)

    tol_c = F.lit(tol)
    prev_gap = F.col("_t") - F.col("_prev.t") if direction != "forward" else None
    next_gap = F.col("_next.t") - F.col("_t") if direction != "backward" else None
    if direction == "backward":
        pick = F.when(prev_gap <= tol_c, F.col("_prev.r"))
    elif direction == "forward":
        pick = F.when(next_gap <= tol_c, F.col("_next.r"))
    else:
        prev_ok = prev_gap <= tol_c
        next_ok = next_gap <= tol_c
        use_prev = prev_ok & (~F.coalesce(next_ok, F.lit(False)) | (prev_gap <= next_gap))
        pick = F.when(use_prev, F.col("_prev.r")).when(next_ok, F.col("_next.r"))
    chosen = marked.select(*keys, "_l", pick.alias("_m")).filter(F.col("_m").isNotNull())
    return chosen.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in l_cols], *[F.col(f"_m.{c}").alias(c) for c in r_cols])
