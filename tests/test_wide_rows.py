"""Removing repeated rows: copies are counted exactly, and rows without one are not moved."""

import math
from collections import Counter

from pyspark.sql import functions as F

from signal_lake.plans.analytics import deduplicate


def test_repeated_rows_are_counted_once(spark):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (1, "A", 0.5), (None, None, None), (None, None, None), (2, "", math.nan), (2, "", math.nan), (2, None, math.nan)]
    got = deduplicate(spark.createDataFrame(rows, "n long, text string, value double")).collect()
    assert Counter(map(str, [tuple(r) for r in got])) == Counter(f"{str(r)[:-1]}, {n})" for r, n in
                                                                 {(1, "a", 0.5): 2, (1, "A", 0.5): 1, (None, None, None): 2, (2, "", math.nan): 2, (2, None, math.nan): 1}.items())


def test_rows_without_a_copy_stay_in_their_partition(spark):
    rows = deduplicate(spark.range(0, 4000, 1, 4)).groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), (F.max("id") - F.min("id") + 1).alias("span"))
    assert [(r.rows, r.span) for r in rows.collect()] == [(1000, 1000)] * 4
