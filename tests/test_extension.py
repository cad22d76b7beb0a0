"""Extra fields become typed columns that lose no value."""

from pyspark.sql import functions as F

from signal_lake import jobs
from signal_lake.lake import extension, refine
from signal_lake.lake.layout import LakePaths
from signal_lake.schema import COLUMN_NAMES

# Lines made up for this test.
LINES = [
    '{"pod": "a", "whole": 1, "number": 1, "flag": true, "mixed": 1, "none": null, "Pod": "x", "big": 9223372036854775807}',
    '{"whole": -7, "number": 2.0, "flag": false, "mixed": "one", "tags": {"a": [1]}, "big": 9223372036854775808}',
    '{"whole": null, "number": 1e3, "flag": null, "mixed": true, "tags": "", "POD": "y"}',
    '{"whole": "not json',
    "  ",
]


def test_types_hold_for_all_lines(spark, tmp_lake):
    lake = LakePaths(tmp_lake)
    lines = spark.createDataFrame([(f"bronze/s/{i}.json", 1, t) for i, t in enumerate(LINES)], "file_path string, line_no long, text string").repartition(3)
    fields = {r.field: tuple(r)[1:] for r in extension.extend_silver(spark, lines, lake).collect()}
    assert fields == {
        "whole": ("bigint", 3, 2), "number": ("double", 3, 3), "flag": ("boolean", 3, 2), "mixed": ("string", 3, 3), "none": ("string", 1, 0),
        "Pod": ("string", 1, 1), "POD": ("string", 1, 1), "tags": ("string", 2, 2), "big": ("double", 2, 2),
    }
    rows = {r.file_path[9]: r for r in extension.read_extended(spark, lake).collect()}
    # Names that differ only in case get a number, in order of the fields.
    assert (rows["0"].pod, rows["0"].Pod_3, rows["2"].POD_2) == ("a", "x", "y")
    assert [rows[i].mixed for i in "012"] == ["1", "one", "true"] and rows["1"].tags == '{"a":[1]}' and rows["2"].number == 1000.0


def test_filled_counts_the_new_columns_values(spark, sf_small, tmp_lake):
    fields = jobs.extend_silver_schema(spark, sf_small, tmp_lake).collect()
    table = extension.read_extended(spark, LakePaths(tmp_lake))
    names = extension.column_names([f.field for f in fields], ["file_path", "line_no", "event_date", *COLUMN_NAMES])
    filled = table.agg(*[F.count(F.col(f"`{names[f.field]}`")) for f in fields]).first()
    assert fields and list(filled) == [f.filled for f in fields]
    lines = spark.read.parquet(f"{sf_small}/bronze_lines.parquet").where(refine.is_bronze_ndjson(F.col("file_path")))
    plain = refine.silver_rows(refine.classify_lines(lines)).select("file_path", "line_no", *COLUMN_NAMES)
    assert table.select(*plain.columns).exceptAll(plain).isEmpty() and table.count() == plain.count()
