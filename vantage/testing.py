"""Helpers to compare a DataFrame with the same result computed by SQL in DuckDB.

Used by the test suite; kept in the library so that any data team can check
their own job against an independent statement of what it should return.
"""

from __future__ import annotations

import datetime
import math

import pandas as pd


def duckdb_result(sql: str, root: str, table_names) -> pd.DataFrame:
    """Run ``sql`` in an in-process DuckDB with each Parquet table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in table_names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            first = next((v for v in s if v is not None), None)
            if isinstance(first, datetime.date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(_plain)
    return out


def _plain(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v) if not isinstance(v, (int, bool)) else v)


def _close(a, b, rel: float, abs_: float) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        na = na or bool(pd.isna(a))
        nb = nb or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if na or nb:
        return na and nb
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b or str(a) == str(b)


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> str | None:
    """``None`` when both frames hold the same multiset of rows (float tolerance), else a message."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    cols = list(a.columns)
    rows_a = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rows_e = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for i, (ra, re_) in enumerate(zip(rows_a, rows_e)):
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel, abs_):
                return f"row {i} column {c}: {x!r} vs {y!r}\n{ra}\n{re_}"
    return None
