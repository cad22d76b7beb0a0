"""Sending this package's code to Python workers, which may run on machines without it."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGE = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=1)
def _archive() -> str:
    folder = tempfile.mkdtemp(prefix="package-")
    return shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)


@lru_cache(maxsize=8)
def _send(context) -> None:
    context.addPyFile(_archive())


def send_code(df: DataFrame) -> None:
    """Make the package importable in the workers of the frame's session; does so once for each session."""
    _send(df.sparkSession.sparkContext)
