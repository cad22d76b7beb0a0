"""Numbering the rows of ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signal_lake.llm.storage import stored

ROW, PART, FIRST = "__row", "__part", "__first"


def number_rows(df: DataFrame, groups: list[str], order: list[str], place: str = "place", size: str = "group_rows") -> DataFrame:
    """Add each row's place in its group, from 0 without gaps, and the group's number of rows.

    Nulls come first and are a group of their own. The table is sorted by
    range, so a group that holds most rows spreads over many tasks. Rows that
    are equal in ``order`` are numbered in an open order. An empty table stays
    empty.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    by_range = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(by_range.withColumn(ROW, F.monotonically_increasing_id()), "ordered-rows").withColumn(PART, F.shiftright(ROW, 33))
    # A group's rows in one partition are a run without gaps; there are about as many runs as groups and partitions.
    runs = ordered.groupBy(PART, *groups).agg(F.min(ROW).alias(FIRST), F.count("*").alias("__rows"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(PART).alias("__p"), *[F.col(c).alias(f"__g_{c}") for c in groups],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col(FIRST)).alias("__shift"), F.sum("__rows").over(whole).alias(size),
    )
    same = F.col(PART) == F.col("__p")
    for c in groups:
        same &= F.col(c).eqNullSafe(F.col(f"__g_{c}"))
    return ordered.join(runs, same).select(*df.columns, (F.col(ROW) + F.col("__shift")).alias(place), size)
