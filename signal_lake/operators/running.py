"""Running totals over the rows of a key in order, without a task for each key.

A window per key sorts all rows of that key in one task. Here the caller names
the stretches that a key's rows fall into, such as the hours of their time.
Each stretch is summed up by itself, one row for each stretch carries the result
on to the stretches that follow, and no task sees more than one stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each aggregate with the way to put two of its results together; NULL is no value.
MERGES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def join_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal ``keys``, NULL being equal to NULL; each key appears once."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    return left.join(renamed, same).drop(*[f"__{k}" for k in keys])


def running(df: DataFrame, keys: list[str], order: list[Column], stretch: Column, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with the named totals over the rows of the same key up to each row, that row included.

    ``totals`` maps a new column to an aggregate (``sum``, ``min`` or ``max``) and
    the column it takes; ``<name>_all`` is the same over the whole key. Rows that
    are equal in ``order`` share their totals. ``stretch`` must never fall while
    ``order`` rises, with NULLs last. NULL is a key like any other. Count
    repeated rows first where one moment or value may hold very many.
    """
    placed = df.withColumn("stretch", stretch)
    within = Window.partitionBy(*keys, "stretch").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(F.col("stretch").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*keys, "stretch").agg(*[MERGES[kind][0](column).alias(name) for name, (kind, column) in totals.items()])
    carried = sums.select(
        *keys,
        "stretch",
        *[MERGES[kind][0](name).over(earlier).alias(f"{name}_before") for name, (kind, _) in totals.items()],
        *[MERGES[kind][0](name).over(whole).alias(f"{name}_all") for name, (kind, _) in totals.items()],
    )
    local = placed.select("*", *[MERGES[kind][0](column).over(within).alias(name) for name, (kind, column) in totals.items()])
    joined = join_equal(local, carried, [*keys, "stretch"])
    merged = {name: MERGES[kind][1](F.col(f"{name}_before"), F.col(name)) for name, (kind, _) in totals.items()}
    return joined.withColumns(merged).drop("stretch", *[f"{name}_before" for name in totals])
