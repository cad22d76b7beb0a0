"""The reports on single experiments, made for all experiments at once and published as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake import gold
from signal_lake.lake.layout import LakePaths
from signal_lake.operators.ranking import first_rows, near_start
from signal_lake.plans import reports
from signal_lake.schema import COLUMN_NAMES


def timelines(df: DataFrame, limit: int = 500) -> DataFrame:
    """The first rows of every experiment's timeline."""
    # The first 16 characters of a timestamp are its minute.
    early = near_start(df.select(*COLUMN_NAMES), "experiment_id", F.substring("timestamp", 1, 16), limit)
    first = first_rows(early, "experiment_id", reports.timeline_order(), limit)
    return first.select("experiment_id", F.col("position").cast("long"), *[c for c in COLUMN_NAMES if c != "experiment_id"])


def busiest_flows(df: DataFrame, limit: int = 50) -> DataFrame:
    """The busiest flow groups of every experiment."""
    return first_rows(reports.flow_groups(df), "experiment_id", reports.flow_order(), limit).select("experiment_id", *reports.flow_columns())


REPORTS = {
    "timeline": timelines,
    "burst_summary": reports.burst_summaries,
    "bottlenecks": reports.bottleneck_ranks,
    "phases": lambda df: reports.completed_phases(df).select("experiment_id", *reports.phase_columns()),
    "flows": busiest_flows,
    "predict": reports.predicted_bursts,
}


def report_table(name: str) -> str:
    return f"report_{name}"


def publish_reports(spark: SparkSession, events: DataFrame, lake: LakePaths) -> DataFrame:
    """Publish each report's rows for every experiment as one Gold table, and count them per experiment.

    A table holds ``experiment_id`` and the report's columns, and replaces the
    one before as a whole. Rows without an experiment are left out. An
    experiment without rows in a report counts 0.
    """
    known = events.where("experiment_id is not null")
    counts = None
    for name, build in REPORTS.items():
        path = gold.publish(spark, build(known), lake, report_table(name))
        rows = spark.read.parquet(path).groupBy("experiment_id").agg(F.count("*").alias("row_count")).withColumn("report", F.lit(name))
        counts = rows if counts is None else counts.unionByName(rows)
    wanted = known.select("experiment_id").distinct().withColumn("report", F.explode(F.array(*map(F.lit, REPORTS))))
    return wanted.join(counts, ["experiment_id", "report"], "left").fillna(0, ["row_count"])
