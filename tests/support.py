"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def canonical(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            out.append(_norm(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    return f"{x:.4f}" if isinstance(x, float) else str(x)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()],
                        columns=df.columns)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    got = spark_rows(spark_df)
    want = duckdb_rows(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = canonical(got), canonical(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _same(a, b), (a, b)
