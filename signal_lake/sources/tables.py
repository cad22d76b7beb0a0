"""Readers for the lake's tables stored as Parquet under one root folder.

``root`` is any folder or URI Spark can read; each table is
``<root>/<name>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signal_lake.schema import COLUMN_NAMES, conform
from signal_lake.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_signals(spark: SparkSession, root: str, name: str = "telemetry") -> DataFrame:
    """The typed signal table in the canonical 72-column schema.

    A table already in the canonical schema passes through unchanged (the
    casts are no-ops that Catalyst removes), so column pruning and filter
    pushdown still reach the Parquet scan.
    """
    df = read_table(spark, root, name)
    if df.columns == COLUMN_NAMES:
        return df
    return conform(df)
