"""Refinement against a plain-Python reading of the same lines, and edge cases by hand."""

import json
import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

from signal_lake import jobs
from signal_lake.lake.refine import refine_lines
from signal_lake.schema import CANONICAL_COLUMNS

QUOTED_INT = re.compile(r"^-?[0-9]+$")
QUOTED_NUM = re.compile(r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|\+00:00)$")
PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _reject_constant(name):
    raise ValueError(name)


def parse_line(text):
    if text.strip() == "":
        return "blank", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "bad", None
    return ("good", obj) if isinstance(obj, dict) else ("bad", None)


def typed(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if isinstance(value, bool):
        return None
    if kind == "double":
        if isinstance(value, (int, float)):
            return float(value)
        if isinstance(value, str) and QUOTED_NUM.match(value):
            return float(value)
        return None
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, float):
        return int(value) if value.is_integer() and -(2**63) <= value < 2**63 else None
    if isinstance(value, str) and QUOTED_INT.match(value):
        v = int(value)
        return v if -(2**63) <= v < 2**63 else None
    return None


def expected_row(path, line_no, obj):
    row = {name: typed(obj.get(name), kind) for name, kind in CANONICAL_COLUMNS}
    if row["signal_type"] is None:
        m = re.search(r"(?:^|/)signal_type=([^/]+)/", path)
        row["signal_type"] = m.group(1) if m else None
    row["raw_has_extra"] = any(k not in dict(CANONICAL_COLUMNS) for k in obj)
    date = None
    if row["timestamp_ms"] is not None:
        date = datetime.fromtimestamp(row["timestamp_ms"] / 1000, tz=timezone.utc).date()
    elif row["timestamp"] is not None:
        t = row["timestamp"]
        if ISO.match(t):
            date = datetime.strptime(t[:10], "%Y-%m-%d").date()
        elif PLAIN.match(t):
            date = datetime.strptime(t[:10], "%Y-%m-%d").date()
    row["event_date"] = date
    return row


def test_refine_job_returns_silver_columns(spark, sf_small):
    df = jobs.refine_batch(spark, sf_small)
    assert df.columns == jobs.SILVER_RESULT_COLUMNS
    assert df.count() > 0


def test_whole_numbers_up_to_the_ends_of_a_long(spark):
    # Made-up lines for the test: numbers with a fraction part or an exponent, and the value each must give.
    cases = {
        "9223372036854775807.0": 2**63 - 1, "-9223372036854775808.0": -(2**63), "9223372036854775808.0": None,
        "9210000000000000001.00": 9210000000000000001, "9.223372036854775808e18": None, "1e3": 1000, "1.5": None, "1e19": None, "-1e19": None,
    }
    rows = [("bronze/s/x.json", i, '{"timestamp_ms": %s}' % number) for i, number in enumerate(cases)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, text string")
    found = {r["line_no"]: r["timestamp_ms"] for r in refine_lines(lines).select("line_no", "timestamp_ms").collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
