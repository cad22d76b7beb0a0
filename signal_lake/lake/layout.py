"""Folder layout of a lake root.

::

    <root>/bronze/...                 raw NDJSON as landed (and compacted Parquet beside it)
    <root>/silver/                    canonical rows, partitioned by part (a batch or a merge), kind, event_date
    <root>/silver-extended/           canonical rows with typed columns for extra fields
    <root>/gold/<table>/              one Parquet table per aggregate
    <root>/_quarantine/               bad lines, partitioned by batch_id
    <root>/_audit/ingest_stats/       per-file refinement counts, partitioned by batch_id
    <root>/_progress/refined_files/   Bronze files already refined, partitioned by batch_id (the commit record)
    <root>/_progress/compacted/       Bronze sources replaced by a compacted Parquet copy
    <root>/_progress/expired_bronze/  Bronze files past retention
    <root>/_progress/live-silver/     manifests of the Silver folders that readers use
    <root>/_checkpoints/<query>/      streaming checkpoints

Any Hadoop-compatible URI works as a root; local paths are used in tests.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakePaths:
    root: str
    silver_dir: str = "silver"

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._join("bronze")

    @property
    def silver(self) -> str:
        return self._join(self.silver_dir)

    @property
    def extended(self) -> str:
        return self._join(f"{self.silver_dir}-extended")

    @property
    def gold(self) -> str:
        return self._join("gold")

    def gold_table(self, name: str) -> str:
        return self._join("gold", name)

    @property
    def quarantine(self) -> str:
        return self._join(f"_quarantine-{self.silver_dir}") if self.silver_dir != "silver" else self._join("_quarantine")

    @property
    def audit(self) -> str:
        return self._join("_audit", "ingest_stats")

    @property
    def progress(self) -> str:
        return self._join("_progress", f"refined_files-{self.silver_dir}" if self.silver_dir != "silver" else "refined_files")

    @property
    def live(self) -> str:
        return self._join("_progress", f"live-{self.silver_dir}")

    @property
    def compacted(self) -> str:
        return self._join("_progress", "compacted")

    @property
    def expired_bronze(self) -> str:
        return self._join("_progress", "expired_bronze")

    def checkpoint(self, name: str) -> str:
        return self._join("_checkpoints", name)
