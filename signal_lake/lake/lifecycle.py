"""Ageing of the lake: file inventory, compaction of aged Bronze files, retention.

The plans work on a file listing ``(path, size_bytes, modified_at)`` with
paths relative to the lake root: the listing a file system reports, or
``list_files`` over a live lake. ``now`` is always an argument, so reruns
and tests are repeatable.

Removing files is left to the storage's own lifecycle rules: compaction
and expiry record the sources they supersede in tombstone tables, and the
Bronze and Silver readers skip what those tables name.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake.markers import file_system
from signal_lake.lake.refine import GOOD, classify_lines, is_bronze_ndjson
from signal_lake.schema import iso_instant_ms

DEFAULT_NOW = datetime(2026, 3, 30, tzinfo=timezone.utc)
COMPACTION_AGE_MS = 3_600_000
RETENTION_DAYS = 30
TIERS = ["bronze", "silver", "gold"]


def epoch_ms(now: datetime) -> int:
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return int(now.timestamp() * 1000)


def refined_copy_key(path: Column) -> Column:
    """``X`` of ``bronze/X.json`` or of ``silver/X.parquet``; NULL for other paths."""
    bronze_x = F.regexp_extract(path, r"^bronze/(.+)[.]json$", 1)
    silver_x = F.regexp_extract(path, r"^silver/(.+)[.]parquet$", 1)
    return F.when(bronze_x != "", bronze_x).when(silver_x != "", silver_x)


def with_refined_flag(listing: DataFrame) -> DataFrame:
    """Bronze NDJSON files of the listing with ``refined``: whether ``silver/X.parquet`` is listed too."""
    silver = listing.filter(F.col("path").startswith("silver/") & F.col("path").endswith(".parquet")).select(
        refined_copy_key(F.col("path")).alias("_x")
    ).distinct().withColumn("refined", F.lit(True))
    bronze = listing.filter(is_bronze_ndjson(F.col("path"))).withColumn("_x", refined_copy_key(F.col("path")))
    return bronze.join(silver, "_x", "left").withColumn("refined", F.coalesce("refined", F.lit(False))).drop("_x")


def unrefined_files(listing: DataFrame) -> DataFrame:
    """Bronze NDJSON files with no refined Silver copy: the input of a catch-up run."""
    return with_refined_flag(listing).filter(~F.col("refined")).select("path", "size_bytes", "modified_at")


def compactable_files(listing: DataFrame, now: datetime = DEFAULT_NOW, age_ms: int = COMPACTION_AGE_MS) -> DataFrame:
    """Bronze NDJSON files modified strictly before ``now - age`` that already have a refined copy."""
    cutoff = epoch_ms(now) - age_ms
    return with_refined_flag(listing).filter(F.col("refined") & (F.unix_millis("modified_at") < cutoff))


def inventory(listing: DataFrame, now: datetime = DEFAULT_NOW, age_ms: int = COMPACTION_AGE_MS) -> DataFrame:
    """Every listed file with tier, extension, size, age and whether compaction would take it."""
    first = F.split(F.col("path"), "/")[0]
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    ext = F.regexp_extract(name, r"[.]([^.]*)$", 1)
    has_dot = name.contains(".")
    eligible = compactable_files(listing, now, age_ms).select("path", F.lit(True).alias("compactable"))
    return listing.join(eligible, "path", "left").select(
        "path",
        F.when(first.isin(*TIERS), first).alias("tier"),
        F.when(has_dot, ext).alias("extension"),
        "size_bytes",
        (F.lit(epoch_ms(now)) - F.unix_millis("modified_at")).alias("age_ms"),
        F.coalesce("compactable", F.lit(False)).alias("compactable"),
    )


def compaction_plan(
    listing: DataFrame, lines: DataFrame, now: datetime = DEFAULT_NOW, age_ms: int = COMPACTION_AGE_MS
) -> DataFrame:
    """One row per file to compact: source, target (``.json`` replaced by ``.parquet``) and its good lines."""
    files = compactable_files(listing, now, age_ms).select(F.col("path").alias("file_path"))
    good = (
        classify_lines(lines.join(files, "file_path", "left_semi"))
        .groupBy("file_path")
        .agg(F.count_if(F.col("_status") == GOOD).alias("rows"))
    )
    return files.join(good, "file_path", "left").select(
        F.col("file_path").alias("source_path"),
        F.regexp_replace(F.col("file_path"), r"[.]json$", ".parquet").alias("target_path"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def row_time_ms() -> Column:
    """A row's time: ``timestamp_ms``, else the ISO ``timestamp`` text, else NULL."""
    return F.coalesce(F.col("timestamp_ms"), iso_instant_ms(F.col("timestamp")))


def retention_counts(df: DataFrame, now: datetime = DEFAULT_NOW, days: int = RETENTION_DAYS) -> DataFrame:
    """Kept and expired rows per signal kind: a row expires when its time is strictly before the cutoff.

    Rows without a time are kept.
    """
    cutoff = epoch_ms(now) - days * 86_400_000
    expired = row_time_ms() < F.lit(cutoff)
    return df.groupBy("signal_type").agg(
        F.count_if(~F.coalesce(expired, F.lit(False))).alias("kept"),
        F.count_if(F.coalesce(expired, F.lit(False))).alias("expired"),
    )


def retained_rows(df: DataFrame, now: datetime = DEFAULT_NOW, days: int = RETENTION_DAYS) -> DataFrame:
    cutoff = epoch_ms(now) - days * 86_400_000
    return df.filter(~F.coalesce(row_time_ms() < F.lit(cutoff), F.lit(False)))


def bronze_expiry_plan(listing: DataFrame, now: datetime = DEFAULT_NOW, days: int = RETENTION_DAYS) -> DataFrame:
    """Bronze ``.json`` and ``.parquet`` files modified strictly before the cutoff."""
    cutoff = epoch_ms(now) - days * 86_400_000
    p = F.col("path")
    return listing.filter(
        p.startswith("bronze/") & (p.endswith(".json") | p.endswith(".parquet")) & (F.unix_millis("modified_at") < cutoff)
    ).select("path", "size_bytes", "modified_at")


def list_files(spark: SparkSession, root: str, under: str | None = None) -> DataFrame:
    """The lake's files as ``(path, size_bytes, modified_at)`` relative to ``root``.

    Uses the ``binaryFile`` source without selecting ``content``, so only
    file metadata is read. ``under`` (a folder relative to ``root``, such as
    ``bronze``) limits the listing to that folder; a missing folder holds no files.
    """
    qualified = _qualified(spark, root)
    target = f"{root.rstrip('/')}/{under}" if under else root
    folder, fs = file_system(spark, target)
    if not fs.exists(folder):
        return spark.createDataFrame([], "path string, size_bytes long, modified_at timestamp")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(target)
        .select("path", "length", "modificationTime")
    )
    rel = F.expr(f"substring(path, {len(qualified) + 2})")
    return files.select(
        rel.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def refresh_lag(batches: DataFrame, files: DataFrame, versions: DataFrame) -> DataFrame:
    """For each Silver batch, how long its files waited from landing until Gold with them was published.

    A batch counts once however often it was replayed, and its first publication
    counts. Times are NULL where no file is listed or Gold never took the batch in.
    """
    landed = files.select(F.col("path").alias("file_path"), "modified_at")
    arrivals = batches.select("batch_id", "file_path").distinct().join(landed, "file_path", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_landed_at"), F.max("modified_at").alias("last_landed_at")
    )
    published = versions.groupBy("batch_id").agg(F.min("published_at").alias("published_at"))
    waited = lambda since: (F.unix_micros("published_at") - F.unix_micros(since)) / 1e6
    return arrivals.join(published, "batch_id", "left").select(
        *arrivals.columns, "published_at", waited("first_landed_at").alias("longest_lag_secs"), waited("last_landed_at").alias("shortest_lag_secs")
    )
