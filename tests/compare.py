"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import json
import os

import duckdb
import numpy as np
import pandas as pd

def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            path = os.path.join(folder, f)
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, str):
            s = s.map(_canon_json)
        out[c] = s
    return out


def _canon_json(x):
    if not isinstance(x, str) or not x.startswith("{"):
        return x
    try:
        obj = json.loads(x)
    except ValueError:
        return x
    for k, v in list(obj.items()):
        try:
            obj[k] = f"{float(v):.6g}" if k in ("avg", "now") else v
        except (TypeError, ValueError):
            pass
    return json.dumps(obj, separators=(",", ":"))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    a, b = _norm(spark_df), _norm(duck_df)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys + floats, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        left, right = a[c], b[c]
        same = (left == right) | (left.isna() & right.isna())
        assert same.all(), f"column {c} differs:\n{pd.concat([left[~same], right[~same]], axis=1).head()}"
    for c in floats:
        ok = np.isclose(a[c].astype(float), b[c].astype(float), rtol=rel, atol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c} differs:\n{pd.concat([a[c][~ok], b[c][~ok]], axis=1).head()}"
