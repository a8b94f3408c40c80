"""Comparison of Spark results with DuckDB expected-result statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "acessos_rows", "zip_members", "member_lines", "landing_runs", "api_requests", "lineitem",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Spark rows equal DuckDB rows as multisets (floats to 9 digits)."""
    got_cols = spark_df.columns
    got = normalise(tuple(r) for r in spark_df.collect())
    cols, want = duck_rows(data_dir, sql)
    want = normalise(want)
    if columns is not None:
        assert got_cols == columns
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
