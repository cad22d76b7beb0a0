"""Spark session defaults and the shared scratch location.

All time arithmetic in this library assumes the session time zone is UTC.
Jobs that must write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); a folder is made only where the
session names none, as in a local run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "signal-lake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and epoch conversions depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_listing_tasks(spark: SparkSession) -> None:
    """List many files with a few tasks for each core instead of one for each path.

    Every task sends a result to the driver, which adds up where thousands of
    small files are listed for each batch of a stream.
    """
    tasks = max(32, 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made and set, so
    ``DataFrame.checkpoint`` works too; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="signal-lake-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one job's output."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def spread(df, min_partitions: int | None = None):
    """Give CPU-heavy per-row work at least the cluster's parallelism.

    Small inputs (one Parquet row group, one text file) scan as a single
    task; they are redistributed round-robin. Inputs that already have
    enough partitions, as any large input has, are returned unchanged, so
    no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
