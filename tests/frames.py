"""Comparison of Spark results with DuckDB results or with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_bars", "trade_ticks", "bar_text_rows", "company_info", "list_lines", "analysis_requests",
          "news_sentiment", "funds", "fund_nav", "index_levels")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    # a zone other than UTC, so the statements are shown not to depend on it
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        t = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return t.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9):
    """Same rows by ``key``, floats equal within tolerance, NULLs equal."""
    got_pd = spark_df.toPandas()
    cols = list(spark_df.columns)
    got = {tuple(r[i] for i in range(len(key))): r for r in rows(got_pd, list(key) + [c for c in cols if c not in key])}
    exp = {tuple(r[i] for i in range(len(key))): r for r in rows(expected, list(key) + [c for c in cols if c not in key])}
    assert len(got_pd) == len(got), "key not unique in result"
    missing = set(exp) - set(got)
    extra = set(got) - set(exp)
    assert not missing and not extra, f"missing {sorted(missing, key=_key)[:5]} extra {sorted(extra, key=_key)[:5]}"
    for k, g in got.items():
        e = exp[k]
        for name, a, b in zip(list(key) + [c for c in cols if c not in key], g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (k, name, a, b)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (k, name, a, b)
            else:
                assert a == b, (k, name, a, b)
