"""Exact values of the time functions and the schema helpers."""

import pytest
from pyspark.sql import functions as F
from signal_lake.schema import CANONICAL_COLUMNS, COLUMN_NAMES, canonical_schema, conform, event_date, iso_instant_ms

TUMBLING = [
    (1000, 5000, 0), (4999, 5000, 0), (5000, 5000, 5000), (9999, 5000, 5000), (10000, 5000, 10000),
    (-7000, 5000, -5000), (1000, 0, None), (1000, -5, None), (None, 5000, None), (5000, None, None),
]
ASOF = [
    (100, 105, 10, 5), (100, 110, 10, 10), (100, 111, 10, None), (100, 200, 10, None), (110, 100, 10, -10),
    (None, 100, 10, None), (100, 100, 0, 0), (100, 101, 0, None), (100, 90, None, None),
]


def test_iso_instants_and_event_date(spark):
    rows = [
        ("2026-03-07T06:04:55.471Z", None, 1772863495471, "2026-03-07"),
        ("2026-03-07T06:04:55.471+00:00", None, 1772863495471, "2026-03-07"),
        ("2026-03-07 06:04:55", None, 1772863495000, "2026-03-07"),
        ("2026-03-07T06:04:55.471+01:00", None, None, None),
        ("yesterday", None, None, None),
        ("2026-02-30 00:00:00", None, None, None),
        (None, 1772409600000, None, "2026-03-02"),
        ("2026-03-07 06:04:55", 1772409600000, 1772863495000, "2026-03-02"),
    ]
    df = spark.createDataFrame(rows, "timestamp string, timestamp_ms long, want_ms long, want_date string")
    for r in df.select(iso_instant_ms(F.col("timestamp")).alias("ms"), event_date().cast("string").alias("d"),
                       "want_ms", "want_date").collect():
        assert (r["ms"], r["d"]) == (r["want_ms"], r["want_date"])


def test_canonical_schema_shape():
    assert len(CANONICAL_COLUMNS) == 72
    assert len(set(COLUMN_NAMES)) == 72
    assert all(f.nullable for f in canonical_schema().fields)
    assert {t for _, t in CANONICAL_COLUMNS} == {"string", "long", "double", "boolean"}


def test_conform_fills_absent_columns_and_tolerates_bad_values(spark):
    df = spark.createDataFrame([("7", "x", "run-1")], "timestamp_ms string, running string, experiment_id string")
    row = conform(df).first()
    assert conform(df).columns == COLUMN_NAMES
    assert row["timestamp_ms"] == 7 and row["running"] is None and row["experiment_id"] == "run-1" and row["pod"] is None
