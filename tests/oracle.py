"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (3, float(v)) if abs(v) < 2**53 else (3, v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
        return (4, v.isoformat())
    if isinstance(v, date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (7, str(v))


def _norm_row(row):
    return tuple(_norm(v) for v in row)


def spark_rows(df):
    rows = []
    for r in df.collect():
        out = []
        for v in r:
            if hasattr(v, "asDict"):
                v = v.asDict(recursive=True)
            out.append(v)
        rows.append(tuple(out))
    return df.columns, rows


def assert_same_rows(spark_df, sf_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = [_norm_row(r) for r in s_rows]
    b = [_norm_row(r) for r in d_rows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark  {x}\n duckdb {y}"
    return len(a)
