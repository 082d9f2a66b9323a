"""Order-insensitive comparison of result sets, with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 0:
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_value(x) for x in v)
    return v


def rows(frame) -> list[tuple]:
    """Rows of a Spark or pandas DataFrame as normalised tuples.

    Spark rows are collected directly, which keeps null and NaN apart.
    """
    if not isinstance(frame, pd.DataFrame):
        return [tuple(_value(v) for v in r) for r in frame.collect()]
    pdf = frame.copy()
    out = []
    for c in pdf.columns:
        if isinstance(pdf[c].dtype, pd.DatetimeTZDtype):
            pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
    for r in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_value(v) for v in r))
    return out


def _key(v):
    if v is None:
        return (2, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    if isinstance(v, float):
        return (0, f"{v:.6f}")
    return (0, str(v))


def _close(u, v) -> bool:
    nu = u is None or (isinstance(u, float) and math.isnan(u))
    nv = v is None or (isinstance(v, float) and math.isnan(v))
    if nu or nv:
        return (u is None) == (v is None) and nu == nv
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b) for a, b in zip(u, v))
    return u == v


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    sg = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    sw = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(sg, sw):
        assert len(a) == len(b) and all(_close(u, v) for u, v in zip(a, b)), f"{a} != {b}"


def duck(tables_dir: str, sql: str, tables=("readings",)) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return _fetch(con, sql)


def _fetch(con, sql: str) -> pd.DataFrame:
    """Result as an object frame, which keeps NULL and NaN apart."""
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def duck_frames(sql: str, **frames: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return _fetch(con, sql)
