"""The lake service: refinement, Gold refresh, compaction and retention in one entry point.

Refinement and Gold refresh are one checkpointed streaming query
(``refine_stream``). Compaction (every five minutes) and retention (daily)
run when they are due, after a micro-batch or while no files arrive, but never
during one; their last run times are kept in the lake, so a restarted service
resumes the schedule where it stopped, and the stream's checkpoint resumes
refinement without duplicates.
"""

from __future__ import annotations

import math
import time
from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake import live, maintenance
from signal_lake.lake.layout import LakePaths
from signal_lake.lake.silver import read_if_exists
from signal_lake.lake.rebuild import current_lake
from signal_lake.streaming.refine_stream import start_refine_stream

COMPACTION_EVERY_S = 300
RETENTION_EVERY_S = 86_400
LOG_SCHEMA = "task string, ran_at timestamp, detail string"


def _log_path(lake: LakePaths) -> str:
    return f"{lake.root.rstrip('/')}/_progress/service_log"


def _last_run(spark: SparkSession, lake: LakePaths, task: str) -> datetime | None:
    log = read_if_exists(spark, _log_path(lake))
    if log is None:
        return None
    return log.filter(F.col("task") == task).agg(F.max("ran_at")).first()[0]


def _record(spark: SparkSession, lake: LakePaths, task: str, when: datetime, detail: str) -> None:
    spark.createDataFrame([(task, when, detail)], LOG_SCHEMA).write.mode("append").parquet(_log_path(lake))


def run_due_maintenance(spark: SparkSession, lake: LakePaths, now: datetime,
                        compaction_every_s: int = COMPACTION_EVERY_S, retention_every_s: int = RETENTION_EVERY_S) -> None:
    """Run compaction, merging of Silver batches and retention if their period has passed since their last run."""
    for task, every, job in (
        ("compaction", compaction_every_s, lambda: maintenance.compact(spark, lake, now).count()),
        ("merging", compaction_every_s, lambda: live.merge_batches(spark, lake)),
        ("retention", retention_every_s, lambda: maintenance.expire(spark, lake, now).count()),
    ):
        last = _last_run(spark, lake, task)
        naive_now = now.astimezone(timezone.utc).replace(tzinfo=None) if now.tzinfo else now
        if last is None or (naive_now - last).total_seconds() >= every:
            done = job()
            _record(spark, lake, task, naive_now, f"{done} rows")


def run_lake_service(
    spark: SparkSession,
    lake: LakePaths,
    *,
    continuous: bool = False,
    interval: str = "30 seconds",
    now: datetime | None = None,
    run_seconds: float | None = None,
    check_seconds: float = 30,
) -> DataFrame:
    """Run the lake: catch up (or keep running), with Gold refresh and due maintenance; return the service log.

    With ``continuous=False`` the service promotes everything present and
    returns (a resume after a stop). Every ``check_seconds`` it looks whether
    maintenance is due. ``now`` fixes the clock for the maintenance schedule,
    as in tests; by default it is the wall clock.
    """

    def clock() -> datetime:
        return now or datetime.now(timezone.utc)

    def on_batch(result: dict) -> None:
        _record(spark, lake, "refine", clock().replace(tzinfo=None), f"batch {result['batch_id']}: {result['good']} rows")
        run_due_maintenance(spark, current_lake(spark, lake.root), clock())

    turn = Lock()
    ends = time.monotonic() + run_seconds if continuous and run_seconds is not None else math.inf
    query = start_refine_stream(spark, lake, available_now=not continuous, interval=interval, on_batch=on_batch, turn=turn)
    while not query.awaitTermination(max(0.01, min(check_seconds, ends - time.monotonic()))):
        if time.monotonic() >= ends:
            query.stop()
            break
        with turn:
            run_due_maintenance(spark, current_lake(spark, lake.root), clock())
    run_due_maintenance(spark, current_lake(spark, lake.root), clock())
    log = read_if_exists(spark, _log_path(lake))
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)
