"""Shared helpers of the tests: building small bar frames and comparing results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_bars", "intraday_bars", "ticks", "exchange_trades", "wide_bars", "feeds", "lexicon", "watch_requests")


def golden_bars(n: int = 120, symbol: str = "GLD1") -> list[tuple]:
    """A closed-form daily series whose indicator values are pinned in the tests."""
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(n):
        close = 100 + abs(i % 40 - 20) + (i * 7 % 11) / 4 + i / 8
        open_ = close + (i * 3 % 5 - 2) / 4
        high = max(open_, close) + (1 + i % 3) / 4
        low = min(open_, close) - (1 + i % 4) / 4
        volume = 1000 + 100 * (i * 13 % 17)
        rows.append((symbol, start + timedelta(days=i), open_, high, low, close, volume))
    return rows


BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint"


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    keys = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])]
    return out.sort_values(keys).reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    got, want = normalize(got), normalize(want[list(got.columns)])
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"column {c} differs at {np.where(~close)[0][:5]}: {a[~close][:5]} vs {b[~close][:5]}"
        else:
            assert (a.astype(str).to_numpy() == b.astype(str).to_numpy()).all(), f"column {c} differs"


def isclose(a, b, tol=1e-6) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
