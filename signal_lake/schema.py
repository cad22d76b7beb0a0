"""The canonical signal schema and the helpers that bring any table into it.

Every signal row (log line, metric sample, event, network flow or run result)
is one wide, sparse row of 72 nullable columns. Silver is stored in this
schema; fields outside it are kept as JSON text in ``raw``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 72 canonical columns in canonical order, with their Spark types.
# Every integer, signed or not, is a long.
CANONICAL_COLUMNS: list[tuple[str, str]] = [
    ("timestamp", "string"),
    ("timestamp_ms", "long"),
    ("cluster", "string"),
    ("experiment_id", "string"),
    ("signal_type", "string"),
    ("source", "string"),
    ("delivery_tier", "string"),
    ("namespace", "string"),
    ("pod", "string"),
    ("container", "string"),
    ("node", "string"),
    ("app", "string"),
    ("level", "string"),
    ("message", "string"),
    ("event_type", "string"),
    ("event_source", "string"),
    ("metric_name", "string"),
    ("metric_value", "double"),
    ("src_pod", "string"),
    ("src_namespace", "string"),
    ("dst_pod", "string"),
    ("dst_namespace", "string"),
    ("protocol", "string"),
    ("verdict", "string"),
    ("l7_type", "string"),
    ("dns_query", "string"),
    ("http_method", "string"),
    ("http_url", "string"),
    ("flow_direction", "string"),
    ("dst_port", "long"),
    ("http_code", "long"),
    ("akeyless_flow", "boolean"),
    ("scenario", "string"),
    ("running", "long"),
    ("pending", "long"),
    ("failed", "long"),
    ("injected", "long"),
    ("elapsed_ms", "long"),
    ("peak_running", "long"),
    ("injection_rate", "double"),
    ("injection_rate_pct", "double"),
    ("burst_replicas", "long"),
    ("burst_running", "long"),
    ("burst_injected", "long"),
    ("burst_first_ready_ms", "long"),
    ("burst_ready_ms", "long"),
    ("burst_success_rate", "double"),
    ("burst_admission_rate", "double"),
    ("burst_gw_throughput", "double"),
    ("restart_count", "long"),
    ("state_reason", "string"),
    ("qos_class", "string"),
    ("predicted_gw_replicas", "long"),
    ("predicted_wh_replicas", "long"),
    ("predicted_min_secs", "double"),
    ("predicted_throughput", "double"),
    ("prediction_error_pct", "double"),
    ("prediction_formula", "string"),
    ("prediction_verdict", "string"),
    ("gw_request_duration_ms", "long"),
    ("wh_admission_duration_ms", "long"),
    ("gw_operation", "string"),
    ("raw", "string"),
    ("pods_requested", "long"),
    ("gateway_replicas", "long"),
    ("webhook_replicas", "long"),
    ("init_containers", "long"),
    ("secrets_per_pod", "long"),
    ("ipamd_warmup_secs", "long"),
    ("nodes", "long"),
    ("customer", "string"),
    ("confluence_page_id", "string"),
]

COLUMN_NAMES: list[str] = [name for name, _ in CANONICAL_COLUMNS]
COLUMN_TYPES: dict[str, str] = dict(CANONICAL_COLUMNS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Signal kinds that Silver partitions by.
SIGNAL_KINDS = ["event", "log", "metric", "flow", "experiment_result"]


def canonical_schema() -> T.StructType:
    """The canonical schema as a Spark ``StructType``; every field is nullable."""
    return T.StructType(
        [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in CANONICAL_COLUMNS]
    )


def conform(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto the canonical schema.

    Columns present in ``df`` are converted with ``try_cast`` (a value that
    does not fit becomes NULL instead of failing the job); absent ones become
    typed NULLs. Columns listed in ``keep`` are carried after the canonical
    ones unchanged.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, kind in CANONICAL_COLUMNS:
        if name in present:
            cols.append(F.col(name).try_cast(_SPARK_TYPES[kind]).alias(name))
        else:
            cols.append(F.lit(None).cast(_SPARK_TYPES[kind]).alias(name))
    for extra in keep or []:
        cols.append(F.col(extra))
    return df.select(*cols)


def event_date(ts_ms: Column | str = "timestamp_ms", ts_text: Column | str = "timestamp") -> Column:
    """The UTC date of a row: from epoch milliseconds, else from the ISO text, else NULL.

    The session time zone must be UTC (see ``signal_lake.session``).
    """
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    text = F.col(ts_text) if isinstance(ts_text, str) else ts_text
    return F.coalesce(F.to_date(F.timestamp_millis(ms)), F.to_date(parse_iso_instant(text)))


# Timestamp spellings read as UTC instants: millisecond ISO text ending in Z
# or +00:00, and space-separated text without millis.
ISO_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+]00:00)$"
PLAIN_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_iso_instant(text: Column) -> Column:
    """Read the timestamp spellings that shippers send as an instant (UTC).

    Accepted forms: ``YYYY-MM-DDTHH:MM:SS.sssZ``, the same with ``+00:00``, and
    ``YYYY-MM-DD HH:MM:SS`` taken as UTC. Anything else gives NULL.
    """
    iso_z = text.rlike(ISO_MILLIS_PATTERN)
    plain = text.rlike(PLAIN_SECONDS_PATTERN)
    return F.when(iso_z, F.try_to_timestamp(F.substring(text, 1, 23), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))).when(
        plain, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    )


def iso_instant_ms(text: Column) -> Column:
    """Epoch milliseconds of ``parse_iso_instant``; NULL when the text is not one of its forms."""
    return F.unix_millis(parse_iso_instant(text))
