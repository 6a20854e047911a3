"""Comparison of a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rows_of(rel.fetchall())


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, con, sql: str, key=None, rel: float = 1e-9):
    """Assert equal rows (order ignored; floats within ``rel``)."""
    columns = spark_df.columns
    got = spark_rows(spark_df)
    want = duck_rows(con, sql, [f'"{c}"' for c in columns])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    got.sort(key=lambda r: _key([r[i] for i in idx]))
    want.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel=rel), f"column {c}: {a!r} != {b!r}\nspark {g}\nduck  {w}"
