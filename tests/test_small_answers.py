"""Odd values in text tables, raw JSON and requests; all rows are made up for the tests."""

from signal_lake import jobs
from signal_lake.plans.analytics import promote_raw_fields


def test_only_whole_objects_are_promoted(spark):
    raw = ['{"trace_id":"a","attempt":2}', '{"trace_id":"a"} junk', '{"trace_id":"a"},{"trace_id":"b"}', "[]", "", None]
    df = spark.createDataFrame([("log", i, r) for i, r in enumerate(raw)], "signal_type string, timestamp_ms long, raw string")
    assert [tuple(r) for r in promote_raw_fields(df).collect()] == [("log", 0, "a", 2)]


def test_query_tool_knows_the_tables(spark, sf_small):
    found = jobs.report_tool(spark, sf_small, "query", sql="SELECT count(*) AS n FROM events").collect()
    assert found[0].n > 0
