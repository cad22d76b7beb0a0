"""Reading Parquet files under a root at any depth as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file under ``root``, at any depth, as one table.

    Recursive lookup also reaches bare date directories (``2026-03-02/``)
    that partition discovery would reject; column values come from the
    files, not from directory names. Files with different but compatible
    schemas are merged.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", "true")
        .parquet(root)
    )
