"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    try:
        return sorted(rows, key=_key)
    except TypeError:
        return sorted(rows, key=lambda r: repr(r))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    got_pdf = spark_df.toPandas()
    exp_pdf = con.execute(sql).df()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_pdf.itertuples(index=False, name=None)]
        exp = [tuple(_norm(v) for v in r) for r in exp_pdf.itertuples(index=False, name=None)]
    else:
        got, exp = rows_of(got_pdf), rows_of(exp_pdf)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(x, y) for x, y in zip(g, e)), f"row {i}: {g} != {e}"
    return len(got)
