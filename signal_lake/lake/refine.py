"""Refinement of raw NDJSON lines into canonical Silver rows.

Input is a DataFrame of lines, ``(file_path, line_no, text)``: either the
landed lines table or ``signal_lake.sources.bronze.read_bronze_lines`` over
the Bronze folder. Each line is parsed once, as a JSON object into a
``map<string, variant>``; the map answers whether the line is one JSON
object, gives every member with its JSON type, and yields the members
outside the canonical schema for ``raw``.

Type rules for a member named like a canonical column:

* long: a JSON integer, a number with zero fraction (``1.0``) or a quoted
  integer (``"7"``);
* double: any number or quoted number;
* string: a JSON string, unchanged;
* boolean: a JSON boolean.

Any other value gives NULL. A line that is empty after trimming white space
is blank and skipped; a line that is not one JSON object is bad and goes to
quarantine. ``signal_type`` is the line's own value, else the
``signal_type=<kind>`` directory of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.schema import CANONICAL_COLUMNS, COLUMN_NAMES, event_date

BLANK = "blank"
BAD = "bad"
GOOD = "good"

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
QUOTED_INTEGER = r"^-?[0-9]+$"
QUOTED_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$"
WHOLE_DECIMAL = r"^-?[0-9]+([.]0*)?$"
# The first double past the range of a long.
LONG_END = "9.223372036854775808E18D"


def path_signal_type(path: Column) -> Column:
    """The ``signal_type=<kind>`` directory of a path, NULL when there is none."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)signal_type=([^/]+)/", 1), F.lit(""))


def is_bronze_ndjson(path: Column) -> Column:
    """A raw Bronze NDJSON file: ``bronze/...`` ending in ``.json``."""
    return path.startswith("bronze/") & path.endswith(".json")


# Strict JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_members(text: Column) -> Column:
    """The line as ``map<string, variant>``; NULL unless it is exactly one JSON object.

    The JSON reader stops after the first value and ignores what follows, so
    the line is parsed wrapped in brackets, as an array that must hold one
    object; a second value after the object then fails the parse.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", STRICT_JSON)
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    one_object = (F.size(wrapped) == 1) & trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(one_object, wrapped[0])


def line_status(text: Column, members: Column) -> Column:
    return F.when(text.rlike(r"^\s*$"), F.lit(BLANK)).when(members.isNull(), F.lit(BAD)).otherwise(F.lit(GOOD))


def json_kind(member: Column) -> Column:
    """The variant type name of a member (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(member)


def unknown_members_json(members: Column) -> Column:
    """Members outside the canonical schema as compact JSON text; NULL when there are none."""
    # A list of literals is looked up by hash; an array would be searched for every member.
    extra = F.map_filter(members, lambda k, v: ~k.isin(*COLUMN_NAMES))
    return F.when(F.size(extra) > 0, F.to_json(extra))


def _rule_sql(i: int, kind: str) -> str:
    """The type rule for member ``_m<i>`` with JSON type ``_t<i>``, as a SQL expression."""
    m, t = f"_m{i}", f"_t{i}"
    text = f"try_variant_get({m}, '$', 'string')"
    dbl = f"try_variant_get({m}, '$', 'double')"
    ints = ", ".join(f"'{x}'" for x in INTEGER_TYPES)
    number = f"({t} IN ({ints}) OR startswith({t}, 'DECIMAL') OR {t} IN ('DOUBLE', 'FLOAT'))"
    if kind == "string":
        return f"CASE WHEN {t} = 'STRING' THEN {text} END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN try_variant_get({m}, '$', 'boolean') END"
    if kind == "double":
        return (
            f"CASE WHEN {number} THEN {dbl} "
            f"WHEN {t} = 'STRING' AND {text} RLIKE '{QUOTED_NUMBER}' THEN try_cast({text} AS DOUBLE) END"
        )
    if kind == "long":
        return (
            f"CASE WHEN {t} IN ({ints}) THEN try_variant_get({m}, '$', 'bigint') "
            f"WHEN startswith({t}, 'DECIMAL') AND {text} RLIKE '{WHOLE_DECIMAL}' THEN try_variant_get({m}, '$', 'bigint') "
            f"WHEN {number} AND {dbl} = floor({dbl}) AND {dbl} < {LONG_END} THEN try_variant_get({m}, '$', 'bigint') "
            f"WHEN {t} = 'STRING' AND {text} RLIKE '{QUOTED_INTEGER}' THEN try_cast({text} AS BIGINT) END"
        )
    raise ValueError(f"unknown column type {kind!r}")


def with_canonical_columns(df: DataFrame, keep: list[str], path: str | None = None) -> DataFrame:
    """The 72 canonical columns of parsed lines (``_members``), by the type rules, after ``keep``.

    Built in three narrow projections (member lookup, its JSON type once,
    the rule). The rules are written as SQL expressions so the plan is
    built in a few calls, which matters when every micro-batch builds it.
    ``signal_type`` falls back to the path's directory and ``raw`` holds
    the unknown members, else the line's own ``raw`` string.
    """
    n = len(CANONICAL_COLUMNS)
    carried = [*keep, *([path] if path and path not in keep else [])]
    quoted = [f"`{c}`" for c in carried]
    looked = df.select(*carried, unknown_members_json(F.col("_members")).alias("_extra"), "_members").selectExpr(
        *quoted, "_extra", *[f"_members['{name}'] AS _m{i}" for i, (name, _) in enumerate(CANONICAL_COLUMNS)]
    )
    kinds = looked.selectExpr("*", *[f"schema_of_variant(_m{i}) AS _t{i}" for i in range(n)])
    exprs = []
    for i, (name, kind) in enumerate(CANONICAL_COLUMNS):
        rule = _rule_sql(i, kind)
        if name == "signal_type" and path is not None:
            rule = f"coalesce({rule}, nullif(regexp_extract(`{path}`, '(?:^|/)signal_type=([^/]+)/', 1), ''))"
        if name == "raw":
            rule = f"coalesce(_extra, {rule})"
        exprs.append(f"{rule} AS `{name}`")
    return kinds.selectExpr(*[f"`{c}`" for c in keep], *exprs)


def classify_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Lines with their parsed members and status (``blank``, ``bad`` or ``good``)."""
    members = parse_members(F.col("text"))
    return lines.select("*", members.alias("_members")).withColumn(
        "_status", line_status(F.col("text"), F.col("_members"))
    )


def silver_rows(classified: DataFrame, path_col: str = "file_path", line_col: str = "line_no") -> DataFrame:
    """Good lines as Silver rows: the source position, the 72 canonical columns and ``event_date``."""
    good = classified.filter(F.col("_status") == GOOD)
    typed = with_canonical_columns(good, [path_col, line_col], path_col)
    return typed.withColumn("event_date", event_date())


def refine_lines(lines: DataFrame) -> DataFrame:
    """Silver rows of the good lines of Bronze NDJSON files (blank and bad lines give none)."""
    bronze = lines.filter(is_bronze_ndjson(F.col("file_path")))
    return silver_rows(classify_lines(bronze))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Bad lines with where they came from: path, line number, the path's kind and the text unchanged."""
    return classified.filter(F.col("_status") == BAD).select(
        "file_path", "line_no", path_signal_type(F.col("file_path")).alias("signal_type"), "text"
    )


def ingest_stats(classified: DataFrame) -> DataFrame:
    """Per file: lines that became rows, bad lines and blank lines."""
    s = F.col("_status")
    return classified.groupBy("file_path").agg(
        F.count_if(s == GOOD).alias("rows_ingested"),
        F.count_if(s == BAD).alias("bad_lines"),
        F.count_if(s == BLANK).alias("blank_lines"),
    ).select(
        "file_path", path_signal_type(F.col("file_path")).alias("signal_type"), "rows_ingested", "bad_lines", "blank_lines"
    )


NUMERIC_KIND_COLUMNS = [name for name, kind in CANONICAL_COLUMNS if kind in ("long", "double")]


def member_kind(member: Column, member_text: Column) -> Column:
    """JSON kind of a member: integer, float, string, boolean, object, array or null.

    A number is an integer when its text has no fraction or exponent; the
    variant alone cannot tell ``1.0`` from ``1``, so the text decides.
    """
    t = json_kind(member)
    is_number = t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return (
        F.when(is_number & member_text.rlike(QUOTED_INTEGER), F.lit("integer"))
        .when(is_number, F.lit("float"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "VOID", F.lit("null"))
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per canonical numeric field and JSON kind: member count and the smallest line text.

    Members are exploded only for the canonical numeric names (a fixed
    list), so each line yields at most that many rows.
    """
    bronze = lines.filter(is_bronze_ndjson(F.col("file_path")))
    parsed = bronze.select(
        "text",
        parse_members(F.col("text")).alias("_m"),
        F.from_json(F.col("text"), "map<string,string>").alias("_t"),
    ).filter(F.col("_m").isNotNull())
    fields = F.array(*[F.lit(c) for c in NUMERIC_KIND_COLUMNS])
    present = parsed.select(
        "text", "_m", "_t", F.explode(F.filter(fields, lambda f: F.map_contains_key(F.col("_m"), f))).alias("field")
    )
    kinds = present.select("field", "text", member_kind(F.col("_m")[F.col("field")], F.col("_t")[F.col("field")]).alias("kind"))
    return kinds.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("lines"), F.min("text").alias("example"))


def event_time_of_line(members: Column, member_text: Column | None = None) -> Column:
    """The ``timestamp_ms`` member when it is a JSON integer, else NULL."""
    m = members["timestamp_ms"]
    t = json_kind(m)
    return F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(m, "$", "bigint"))


def late_arrivals(lines: DataFrame, listing: DataFrame, late_ms: int = 6 * 3_600_000) -> DataFrame:
    """Per signal kind: lines of listed files, lines with an event time, lines landed over ``late_ms`` after it.

    The landing time is the file's ``modified_at`` in the listing (joined on
    the path; the listing has one row per file).
    """
    files = listing.select(F.col("path").alias("file_path"), F.unix_millis("modified_at").alias("_landed"))
    joined = lines.join(files, "file_path", "inner")
    ev = event_time_of_line(parse_members(F.col("text")))
    lag = F.col("_landed") - F.col("_event")
    return (
        joined.select(path_signal_type(F.col("file_path")).alias("signal_type"), "_landed", ev.alias("_event"))
        .groupBy("signal_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_event").alias("timed_lines"),
            F.count_if(lag > late_ms).alias("late_lines"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def shipper_of(path: Column) -> Column:
    """The shipper directory of a Bronze path (``bronze/<shipper>/...``), NULL for other paths."""
    return F.nullif(F.regexp_extract(path, r"^bronze/([^/]+)/", 1), F.lit(""))


def shipper_health(lines: DataFrame, listing: DataFrame, late_ms: int = 6 * 3_600_000) -> DataFrame:
    """Per shipper and signal kind: files, line outcomes, late lines and the bad-line share.

    A shipper that starts truncating lines or landing files hours late shows
    up here before it shows up in the reports.
    """
    bronze = lines.filter(is_bronze_ndjson(F.col("file_path")))
    landed = listing.select(F.col("path").alias("file_path"), F.unix_millis("modified_at").alias("_landed"))
    classified = classify_lines(bronze).join(landed, "file_path", "left")
    ev = event_time_of_line(F.col("_members"))
    s = F.col("_status")
    out = classified.groupBy(
        shipper_of(F.col("file_path")).alias("shipper"), path_signal_type(F.col("file_path")).alias("signal_type")
    ).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == GOOD).alias("good_lines"),
        F.count_if(s == BAD).alias("bad_lines"),
        F.count_if(s == BLANK).alias("blank_lines"),
        F.count_if(F.col("_landed") - ev > late_ms).alias("late_lines"),
    )
    return out.withColumn("bad_share", F.try_divide(F.col("bad_lines").cast("double"), F.col("lines")))
