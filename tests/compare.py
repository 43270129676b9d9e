"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    cols = list(got.columns)
    text_cols = [c for c in cols if not pd.api.types.is_float_dtype(got[c])]
    num_cols = [c for c in cols if pd.api.types.is_float_dtype(got[c])]
    sort_cols = text_cols + num_cols

    def ordered(df):
        keyed = df.copy()
        for c in text_cols:
            keyed[c] = keyed[c].map(lambda v: "\x00" if pd.isna(v) else str(v))
        for c in num_cols:
            keyed[c] = keyed[c].round(6).fillna(-1e300)
        idx = keyed.sort_values(sort_cols, kind="mergesort").index
        return df.loc[idx].reset_index(drop=True)

    g, e = ordered(got), ordered(exp)
    for c in text_cols:
        gv = [None if pd.isna(v) else v for v in g[c]]
        ev = [None if pd.isna(v) else v for v in e[c]]
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(gv, ev)) if a != b]
        assert not bad, f"column {c} differs, first: {bad[:3]}"
    for c in num_cols:
        a, b = g[c].to_numpy(), e[c].to_numpy()
        same = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        assert same.all(), f"column {c} differs at {np.where(~same)[0][:5]}: {a[~same][:5]} vs {b[~same][:5]}"
