"""Typed Silver columns for fields that shippers send outside the canonical schema.

One aggregate over the whole lake finds every such field and the narrowest type
that holds all of its values, so a column's type never depends on one file. Silver
is then written anew with these columns beside the canonical ones.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.lake.layout import LakePaths
from signal_lake.lake.markers import read_marker, write_marker
from signal_lake.lake.refine import GOOD, INTEGER_TYPES, classify_lines, with_canonical_columns
from signal_lake.schema import COLUMN_NAMES, event_date


def extra_fields(classified: DataFrame) -> DataFrame:
    """Every field outside the canonical schema: (field, column_type, lines, filled).

    ``lines`` counts good lines that have the field, ``filled`` those where it
    isn't null. Whole numbers of 64 bits make a bigint, other numbers a double,
    true and false a boolean; anything else, or a mixture, makes a string.
    """
    members = classified.where(F.col("_status") == GOOD).select(F.explode("_members").alias("field", "value")).where(~F.col("field").isin(*COLUMN_NAMES))
    kinds = members.select("field", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")).alias("kind"))
    whole = F.col("kind").isin(*INTEGER_TYPES)
    number = whole | F.col("kind").startswith("DECIMAL") | F.col("kind").isin("DOUBLE", "FLOAT")
    found = kinds.groupBy("field").agg(
        F.count("*").alias("lines"), F.count_if(F.col("kind") != "VOID").alias("filled"),
        F.count_if(whole).alias("whole"), F.count_if(number).alias("numbers"), F.count_if(F.col("kind") == "BOOLEAN").alias("flags"),
    )
    all_are = lambda count: (F.col("filled") > 0) & (F.col(count) == F.col("filled"))
    kind = F.when(all_are("whole"), "bigint").when(all_are("numbers"), "double").when(all_are("flags"), "boolean").otherwise("string")
    return found.select("field", kind.alias("column_type"), "lines", "filled")


def column_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """A column for each field, named like it; names that differ from another only in case get a number."""
    names, used = {}, {t.lower() for t in taken}
    for field in sorted(fields):
        name, number = field, 2
        while name.lower() in used:
            name, number = f"{field}_{number}", number + 1
        names[field] = name
        used.add(name.lower())
    return names


def typed_member(field: str, kind: str) -> Column:
    """The field's value in its column's type; a string column holds text as it is and anything else as JSON."""
    value = F.col("_members")[F.lit(field)]
    if kind != "string":
        return F.try_variant_get(value, "$", kind)
    present = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.when(present == "STRING", F.try_variant_get(value, "$", "string")).when(present != "VOID", F.to_json(value))


def extend_silver(spark: SparkSession, lines: DataFrame, lake: LakePaths) -> DataFrame:
    """Write all good lines as Silver rows with a typed column for each extra field; returns the fields.

    Readers of ``read_extended`` move to the new table in one step. The
    canonical columns, ``raw`` included, are as before.
    """
    classified = classify_lines(lines)
    fields = extra_fields(classified)
    # One row for each new column, as the table's schema has too.
    held = fields.collect()
    names = column_names([f.field for f in held], ["file_path", "line_no", "event_date", *COLUMN_NAMES])
    rows = with_canonical_columns(classified.where(F.col("_status") == GOOD), ["file_path", "line_no", "_members"], "file_path")
    added = [typed_member(f.field, f.column_type).alias(names[f.field]) for f in held]
    table = rows.select("file_path", "line_no", *COLUMN_NAMES, event_date().alias("event_date"), *added)
    version = f"v{int(time.time() * 1000)}"
    table.write.parquet(f"{lake.extended}/{version}")
    write_marker(spark, lake.extended, version)
    return spark.createDataFrame(held, fields.schema)


def read_extended(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Silver with its extra columns, as last written."""
    return spark.read.parquet(f"{lake.extended}/{read_marker(spark, lake.extended)}")
