"""Per-kind counts in one-minute buckets, kept current as telemetry arrives.

The stream groups by ``(signal_type, tumbling_window(timestamp_ms, width))``
with no watermark, so no row is dropped for being late and rows without a
time count in the NULL bucket. The state holds one count per bucket and
kind. Each trigger publishes the complete result as a new version of a
Parquet table; the checkpoint makes a restart resume without counting
anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signal_lake.functions.time import tumbling_window
from signal_lake.lake import gold
from signal_lake.lake.layout import LakePaths
from signal_lake.schema import canonical_schema

TABLE = "signal_minute_counts"


def tumbling_stream(events: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """The streaming aggregate: rows per kind and bucket start."""
    bucket = tumbling_window(F.col("timestamp_ms"), F.lit(width_ms)).alias("window_start")
    return events.groupBy("signal_type", bucket).agg(F.count(F.lit(1)).alias("rows"))


def start_tumbling_counts(
    spark: SparkSession,
    source: str,
    lake: LakePaths,
    *,
    width_ms: int = 60_000,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count Parquet signal rows arriving under ``source`` and publish the counts as a Gold table."""
    reader = spark.readStream.schema(canonical_schema()).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = tumbling_stream(reader.parquet(source), width_ms)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        gold.publish(spark, batch, lake, TABLE)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", lake.checkpoint(TABLE))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_counts(spark: SparkSession, lake: LakePaths) -> DataFrame | None:
    return gold.read_gold(spark, lake, TABLE)
