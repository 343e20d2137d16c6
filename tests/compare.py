"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

GRID_TABLES = ["grid_areas", "balance_quarters", "freq_samples", "recorder_readings", "indicator_minutes", "public_holidays", "feed_lines"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in GRID_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and all(isinstance(v, (pd.Timestamp, dt.date)) for v in s.dropna()[:5]):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rtol: float = 1e-9, atol: float = 1e-9):
    """Same columns, same rows (after sorting by ``keys`` or all columns), numbers within tolerance."""
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    keys = keys or list(got.columns)
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            ga = pd.to_numeric(g, errors="coerce").to_numpy(dtype=float)
            ea = pd.to_numeric(e, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(ga) & np.isnan(ea)
            close = np.isclose(ga, ea, rtol=rtol, atol=atol) | both_nan
            bad = np.flatnonzero(~close)
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows {bad[:5]}: got {ga[bad[:5]]}, expected {ea[bad[:5]]}"
        else:
            gl = [None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT) else v for v in g.tolist()]
            el = [None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT) else v for v in e.tolist()]
            gl = [str(v) if v is not None else None for v in gl]
            el = [str(v) if v is not None else None for v in el]
            mism = [i for i, (a, b) in enumerate(zip(gl, el)) if a != b]
            assert not mism, f"column {c}: {len(mism)} mismatches, first {[(gl[i], el[i]) for i in mism[:3]]}"
