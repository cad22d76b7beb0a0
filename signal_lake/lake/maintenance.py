"""Running compaction and retention on a live lake.

Neither job deletes files. Compaction writes each aged, already refined
NDJSON file's lines, bad and blank ones too, as ``<name>.parquet`` beside it and records the
source as superseded once the copy is in place. Retention moves Silver readers
to folders without the expired rows and records the Bronze files past the
cutoff. ``bronze_lines`` below honours these records, and physical removal is
left to the storage's lifecycle rules, which can act on the same records.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake import gold, lifecycle, live
from signal_lake.lake.layout import LakePaths
from signal_lake.lake.refine import is_bronze_ndjson
from signal_lake.lake.silver import read_if_exists, read_silver, refined_files
from signal_lake.sources.bronze import read_compacted_lines, read_bronze_text
from signal_lake.session import checkpoint_root
from signal_lake.sources.files import write_parquet_files


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def superseded_paths(spark: SparkSession, lake: LakePaths) -> DataFrame | None:
    """Bronze paths that readers skip: compacted sources and files past retention."""
    parts = []
    compacted = read_if_exists(spark, lake.compacted)
    if compacted is not None:
        parts.append(compacted.select(F.col("source_path").alias("file_path")))
    expired = read_if_exists(spark, lake.expired_bronze)
    if expired is not None:
        parts.append(expired.select(F.col("path").alias("file_path")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def bronze_lines(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Every live Bronze line: NDJSON files not superseded, plus lines kept in compacted copies."""
    text = read_bronze_text(spark, lake.root)
    skip = superseded_paths(spark, lake)
    if skip is not None:
        text = text.join(skip, "file_path", "left_anti")
    compacted = read_compacted_lines(spark, lake.root) if read_if_exists(spark, lake.compacted) is not None else None
    if compacted is None:
        return text
    expired = read_if_exists(spark, lake.expired_bronze)
    if expired is not None:
        # A copy is as old as its own file, not as the source that it replaced.
        copies = expired.where(F.col("path").endswith(".parquet")).select(F.regexp_replace("path", r"[.]parquet$", ".json").alias("file_path"))
        compacted = compacted.join(copies, "file_path", "left_anti")
    return text.unionByName(compacted)


def copy_lines(spark: SparkSession, lake: LakePaths, lines: DataFrame, now: datetime) -> DataFrame:
    """Write every file of ``lines`` as Parquet beside its source, then record the sources as superseded.

    Returns (source_path, target_path, rows), where rows counts all lines.
    """
    copied = lines.select(F.regexp_replace("file_path", r"[.]json$", ".parquet").alias("_target"), "line_no", "text")
    written = write_parquet_files(copied, lake.root, "_target", "line_no").select(
        F.regexp_replace("path", r"[.]parquet$", ".json").alias("source_path"),
        F.col("path").alias("target_path"),
        F.col("lines").alias("rows"),
    )
    # Writing the tombstones runs the copy job; tasks publish each copy before their rows are recorded.
    run_id = f"compaction-{lifecycle.epoch_ms(now)}-{uuid.uuid4().hex[:8]}"
    _append(written.withColumn("compacted_at", F.lit(now).cast("timestamp")).withColumn("run_id", F.lit(run_id)), lake.compacted)
    return spark.read.parquet(lake.compacted).filter(F.col("run_id") == run_id).select("source_path", "target_path", "rows")


def compact(spark: SparkSession, lake: LakePaths, now: datetime, age_ms: int = lifecycle.COMPACTION_AGE_MS) -> DataFrame:
    """Compact aged, refined Bronze NDJSON files into Parquet copies beside them; return what was compacted."""
    listing = lifecycle.list_files(spark, lake.root, under="bronze")
    done = refined_files(spark, lake)
    if done is None:
        return spark.createDataFrame([], "source_path string, target_path string, rows long")
    cutoff = lifecycle.epoch_ms(now) - age_ms
    candidates = (
        listing.filter(is_bronze_ndjson(F.col("path")) & (F.unix_millis("modified_at") < cutoff))
        .select(F.col("path").alias("file_path"))
        .join(done.select("file_path").distinct(), "file_path", "left_semi")
    )
    skip = superseded_paths(spark, lake)
    if skip is not None:
        candidates = candidates.join(skip, "file_path", "left_anti")
    # Only the candidates are read: their names (one row per aged file) come
    # to the driver once per run, so the rest of Bronze is never scanned.
    names = [r[0] for r in candidates.collect()]
    if not names:
        return spark.createDataFrame([], "source_path string, target_path string, rows long")
    return copy_lines(spark, lake, read_bronze_text(spark, lake.root, files=names), now)


def expired_files(spark: SparkSession, lake: LakePaths, now: datetime, days: int = lifecycle.RETENTION_DAYS, listing: DataFrame | None = None) -> DataFrame:
    """Bronze files past retention that no earlier run recorded and no compacted copy has replaced."""
    listing = lifecycle.list_files(spark, lake.root, under="bronze") if listing is None else listing
    stale = lifecycle.bronze_expiry_plan(listing, now, days)
    skip = superseded_paths(spark, lake)
    return stale if skip is None else stale.join(skip.withColumnRenamed("file_path", "path"), "path", "left_anti")


def expire(
    spark: SparkSession, lake: LakePaths, now: datetime, days: int = lifecycle.RETENTION_DAYS, dry_run: bool = False, listing: DataFrame | None = None
) -> DataFrame:
    """Apply retention: kept and expired Silver rows per kind; a dry run only reports (see also ``expired_files``).

    Silver readers move to folders without the expired rows, Bronze files
    modified before the cutoff are recorded for readers to skip, and Gold is
    rebuilt from the retained rows. ``listing`` gives the lake's files; by
    default they are listed.
    """
    counts = lifecycle.retention_counts(read_silver(spark, lake), now, days)
    if dry_run:
        return counts
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    live.drop_before(spark, lake, lifecycle.epoch_ms(now) - days * 86_400_000)
    stale = expired_files(spark, lake, now, days, listing).withColumn("expired_at", F.lit(now).cast("timestamp"))
    # The record is also read here, so its new rows are stored before they are added.
    checkpoint_root(spark)
    _append(stale.checkpoint(), lake.expired_bronze)
    gold.restart_partials(spark, lake)
    gold.refresh(spark, lake)
    return counts
