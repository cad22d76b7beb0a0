"""The lake's jobs write what they report: Parquet copies, Silver of missed files, the audit and Gold tables."""

import pytest

from signal_lake import jobs
from signal_lake.lake.layout import LakePaths


def test_catch_up_refuses_silver_without_progress(spark, sf_small, tmp_lake):
    spark.range(1).write.parquet(LakePaths(tmp_lake).silver)
    with pytest.raises(RuntimeError, match="without a progress record"):
        jobs.stream_catchup(spark, sf_small, lake_root=tmp_lake)


def test_a_kind_view_reads_its_own_folder(spark, sf_small):
    jobs.signal_tables(spark, sf_small)
    plan = spark.sql("EXPLAIN EXTENDED SELECT count(*) FROM events_metric").first()[0]
    assert "PartitionFilters: [isnotnull(signal_type" in plan
