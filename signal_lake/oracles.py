"""Cross-check SQL kept beside the jobs, as an independent statement of what a job returns.

Each ``<name>.sql`` file holds plain SQL over the lake's tables registered as
views under their own names (``telemetry``, ``query_log``, ...), with the
job's default parameters written in. The tests run it on DuckDB and compare
the rows with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def check_sql_files() -> dict[str, Path]:
    """Every cross-check SQL file in the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def check_sql(name: str) -> str | None:
    path = check_sql_files().get(name)
    return path.read_text() if path else None
