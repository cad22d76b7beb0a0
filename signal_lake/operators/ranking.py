"""Ranks, medians and the first rows of every group, with no task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signal_lake.operators.running import join_equal, running


def first_rows(df: DataFrame, group: str, order: list[Column], limit: int, position: str = "position", splits: int = 64) -> DataFrame:
    """The first ``limit`` rows of each group in the given order, numbered from 1.

    Each group is dealt over ``splits`` tasks that keep their own first rows, so
    that the last ranking of a group sees at most ``limit`` times ``splits`` rows,
    however many it has. Rows are dealt by their content, so a repeated task
    deals them alike. Equal rows count one by one.
    """
    dealt = df.withColumn("__split", F.pmod(F.xxhash64(*df.columns), F.lit(splits)))
    for keys in ([group, "__split"], [group]):
        dealt = dealt.withColumn(position, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(position) <= limit)
    return dealt.drop("__split")


def near_start(df: DataFrame, group: str, coarse: Column, limit: int) -> DataFrame:
    """``df`` without rows that cannot be among the first ``limit`` of their group.

    ``coarse`` must never fall while the order rises, with NULLs last, such as
    the minute of a time. Rows are counted by it, and a group keeps its
    values up to the one that reaches the limit, so wide rows far behind it
    need no sorting. One row for each group is sent to all tasks.
    """
    counted = df.groupBy(F.col(group), coarse.alias("__coarse")).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(group).orderBy(F.col("__coarse").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    reached = counted.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).where(F.col("__before") < limit)
    ends = reached.groupBy(group).agg(F.max("__coarse").alias("__last"), F.max(F.col("__coarse").isNull()).alias("__all"))
    kept = join_equal(df, F.broadcast(ends), [group]).where(F.col("__all") | (coarse <= F.col("__last")))
    return kept.select(*df.columns)


def value_places(df: DataFrame, keys: list[str], value: str, width: int = 1 << 17) -> DataFrame:
    """One row for each key and distinct ``value``, an integer column, with where its rows stand in order.

    ``copies`` rows have the value, ``below`` rows of the key have a smaller one,
    ``values_below`` is the number of those values, and ``rows`` all rows of the
    key. NULL comes last. No task holds a key: its rows are counted by value first,
    and one task then takes the values of a range of ``width``, which it cannot
    hold more of than that.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"), F.lit(1).cast("long").alias("one"))
    totals = {"up_to": ("sum", "copies"), "values": ("sum", "one")}
    placed = running(counted, keys, [F.col(value).asc_nulls_last()], F.expr(f"`{value}` div {width}"), totals)
    return placed.select(
        *keys,
        value,
        "copies",
        (F.col("up_to") - F.col("copies")).alias("below"),
        (F.col("values") - 1).alias("values_below"),
        F.col("up_to_all").alias("rows"),
    )


def medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of an integer column for each key, the mean of the middle two if their number is even."""
    places = value_places(df.where(F.col(value).isNotNull()), keys, value)
    middle = [F.expr("(rows - 1) div 2"), F.expr("rows div 2")]
    found = [F.max(F.when((F.col("below") <= at) & (at < F.col("below") + F.col("copies")), F.col(value).cast("double"))) for at in middle]
    return places.groupBy(*keys).agg(((found[0] + found[1]) / 2).alias(name))


def each_copy(df: DataFrame, copies: str, number: str, block: int = 1 << 16) -> DataFrame:
    """Every row as often as its column ``copies`` says, numbered from 1; blocks keep the lists in memory short."""
    blocks = df.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies), F.lit(block).cast("long"))))
    last = F.least(F.col("first") + (block - 1), F.col(copies))
    return blocks.withColumn(number, F.explode(F.sequence(F.col("first"), last))).drop("first")
