"""Experiment-result datasets: the manifest, landing them in Bronze, and conforming their lines.

A manifest lists ``(position, name, data_file)`` in order; a later entry of
the same name replaces an earlier one. A listed file that has no lines does
not exist and is skipped without error. Landed files go to
``bronze/signal_type=experiment_result/<name>.json``, replacing an earlier
landing of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signal_lake.lake.layout import LakePaths
from signal_lake.lake.refine import GOOD, classify_lines, with_canonical_columns
from signal_lake.sources.files import write_text_files

DATASET_KIND_DIR = "bronze/signal_type=experiment_result"


def _non_blank(text) -> F.Column:
    return ~text.rlike(r"^\s*$")


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per data file: that it exists and its lines that are not blank."""
    return lines.groupBy("data_file").agg(F.count_if(_non_blank(F.col("text"))).alias("lines"))


def manifest_status(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every manifest entry with whether its file exists, its non-blank lines, and whether a later entry replaces it."""
    counts = file_line_counts(lines).withColumn("exists", F.lit(True))
    entries = manifest.join(counts, "data_file", "left").select(
        "position", "name", "data_file", F.coalesce("exists", F.lit(False)).alias("exists"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )
    later_existing = F.max(F.when(F.col("exists"), F.col("position"))).over(Window.partitionBy("name"))
    return entries.select("*", later_existing.alias("_last")).select(
        "position", "name", "data_file", "exists", "lines",
        F.coalesce(F.col("_last") > F.col("position"), F.lit(False)).alias("superseded"),
    )


def winning_entries(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per name, the last manifest entry whose file exists, with its non-blank line count."""
    status = manifest_status(manifest, lines).filter(F.col("exists"))
    return status.filter(~F.col("superseded")).select("name", "data_file", F.col("lines").alias("line_count"))


def ingest_datasets(manifest: DataFrame, lines: DataFrame, lake: LakePaths) -> tuple[DataFrame, int]:
    """Land each name's winning dataset file in Bronze and return ``(landed, total)``.

    ``landed`` has one row per landed name with its data file and non-blank
    line count; ``total`` is the non-blank lines over all processed entries
    (replaced ones included), as the ingest has always counted.
    """
    winners = winning_entries(manifest, lines)
    to_land = lines.join(winners.select("data_file", "name"), "data_file").select(
        F.concat(F.lit(f"{DATASET_KIND_DIR}/"), F.col("name"), F.lit(".json")).alias("path"), "line_no", "text"
    )
    write_text_files(to_land, lake.root, "path", "line_no", "text").collect()
    total = manifest_status(manifest, lines).filter(F.col("exists")).agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    return winners, int(total)


def conform_dataset_lines(lines: DataFrame) -> DataFrame:
    """Dataset lines that are JSON objects, in the canonical schema, with ``data_file`` and ``line_no``."""
    classified = classify_lines(lines)
    return with_canonical_columns(classified.filter(F.col("_status") == GOOD), ["data_file", "line_no"])
