"""Intermediate tables in the shared folder, so that later steps reread them instead of computing them anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from signal_lake.session import checkpoint_root


def new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the table once and return it as read from there."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
