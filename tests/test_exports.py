"""Exported tables read back as they were, and views of one kind read that kind's folder alone."""

import os

from signal_lake import jobs
from signal_lake.schema import conform


def test_a_view_for_every_kind_and_the_empty_one(spark, tmp_path):
    telemetry = conform(spark.createDataFrame([("metric",), ("",), ("",), ("flow",)], "signal_type string"))
    telemetry.write.parquet(os.path.join(tmp_path, "telemetry.parquet"))
    found = {r.view_name: r.row_count for r in jobs.signal_tables(spark, str(tmp_path)).collect()}
    assert found == {"events_metric": 1, "events_": 2, "events_flow": 1}
    assert spark.table("`events_`").count() == 2
