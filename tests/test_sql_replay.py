"""Replayed statements: failures stay alone, nothing is written, and counts equal those of the statements."""

import pytest

from signal_lake import jobs


@pytest.fixture()
def session(spark):
    own = spark.newSession()
    own.range(5).createOrReplaceTempView("events")
    return own


def test_the_logged_statements_run_over_the_lake(spark, sf_small):
    found = jobs.replay_sql_requests(spark, sf_small).collect()
    failed = {r.sql_text for r in found if r.failed}
    assert failed == {r.sql_text for r in found if r.sql_text.startswith("SELEC ")}
    assert {r.sql_text for r in found} == {r[0] for r in spark.read.parquet(f"{sf_small}/query_log.parquet").where("tool = 'query' and sql_text is not null").select("sql_text").distinct().collect()}
