"""Ordered windows per key without putting a whole key into one task.

A window partitioned by a key (experiment, pod) sorts all of that key's
rows in one task, so a hot key becomes one long task. Here each key is also
split into time bins, and every bin gets copies of the few neighbouring rows
its frames can reach (its halo):

* ``rows_before = k``: the last ``k`` rows of each bin are copied into the
  next ``k`` non-empty bins of the key. The ``k`` rows that precede any row
  are then present in its bin: a row among the last ``k`` before a bin is
  among the last ``k`` of its own bin, and no more than ``k`` non-empty
  bins back.
* ``rows_after = j``: the first ``j`` rows of each bin are copied into the
  previous ``j`` non-empty bins.
* ``ms_before = d`` (at most the bin width): rows within ``d`` of the next
  bin's start are copied into that bin.

Windows run partitioned by (keys, bin) and ordered within it; halo rows
are then dropped. Numbering rows within a bin is itself split by bin, and
the bin list per key is small (span / bin width).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _bin(t: Column, width: int) -> Column:
    return t - F.pmod(t, F.lit(width).cast("long"))


def with_halo(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    bin_ms: int = DAY_MS,
    rows_before: int = 0,
    rows_after: int = 0,
    ms_before: int = 0,
) -> DataFrame:
    """``df`` with ``_bin`` and ``_halo`` columns, plus the halo copies described above.

    ``order`` names the columns that sort rows within a key the way the
    windows will (time first; ascending, NULLs last). Rows with a NULL time
    are not supported and must be filtered out.
    """
    if ms_before > bin_ms:
        raise ValueError("ms_before must not exceed bin_ms")
    keys = list(keys)
    base = df.withColumn("_bin", _bin(F.col(time_col), bin_ms)).withColumn("_halo", F.lit(False))
    if not (rows_before or rows_after or ms_before):
        return base
    in_bin = Window.partitionBy(*keys, "_bin")
    numbering = []
    if rows_after:
        numbering.append(F.row_number().over(in_bin.orderBy(*[F.col(c).asc_nulls_last() for c in order])).alias("_rn"))
    if rows_before:
        numbering.append(F.row_number().over(in_bin.orderBy(*[F.col(c).desc_nulls_first() for c in order])).alias("_rd"))
    ranked = base.select("*", *numbering)
    by_bin = Window.partitionBy(*keys).orderBy("_bin")
    bins = base.select(*keys, "_bin").distinct().select(
        *keys,
        "_bin",
        F.array(*[F.lead("_bin", i).over(by_bin) for i in range(1, rows_before + 1)]).alias("_next_bins"),
        F.array(*[F.lag("_bin", i).over(by_bin) for i in range(1, rows_after + 1)]).alias("_prev_bins"),
    )
    empty = F.array().cast("array<bigint>")
    near_end = F.col(time_col) >= F.col("_bin") + F.lit(bin_ms - ms_before) if ms_before else F.lit(False)
    tail = F.col("_rd") <= rows_before if rows_before else F.lit(False)
    head = F.col("_rn") <= rows_after if rows_after else F.lit(False)
    # Each row goes at most once to each bin that needs it.
    targets = F.array_distinct(
        F.concat(
            F.when(tail, F.col("_next_bins")).otherwise(empty),
            F.when(head, F.col("_prev_bins")).otherwise(empty),
            F.when(near_end, F.array((F.col("_bin") + F.lit(bin_ms)).cast("bigint"))).otherwise(empty),
        )
    )
    edge = ranked.filter(tail | head | near_end).join(bins, [*keys, "_bin"])
    moved = edge.select(*[c for c in base.columns if c != "_bin"], F.explode(targets).alias("_to"))
    return base.unionByName(_as_halo(moved, base))


def _as_halo(moved: DataFrame, base: DataFrame) -> DataFrame:
    return moved.filter(F.col("_to").isNotNull()).withColumn("_halo", F.lit(True)).select(
        *[F.col("_to").alias("_bin") if c == "_bin" else F.col(c) for c in base.columns]
    )
