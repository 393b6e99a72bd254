"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trade_events", "feed_messages", "bar_feed", "page_archive", "symbol_map", "bar_settings",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, (int, float)):
            out[c] = pd.to_numeric(s)
    return out


def assert_same_rows(spark_df: pd.DataFrame, ref: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(ref.columns), (list(spark_df.columns), list(ref.columns))
    a, b = _normal(spark_df), _normal(ref)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in a.columns if c not in keys]
    a = a.sort_values(keys + floats, na_position="first", kind="stable").reset_index(drop=True)
    b = b.sort_values(keys + floats, na_position="first", kind="stable").reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {a[bad].head(3).to_dict('records')} vs {b[bad].head(3).to_dict('records')}"
    for c in floats:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if (x is None or (isinstance(x, float) and math.isnan(x))) and (
                y is None or (isinstance(y, float) and math.isnan(y))
            ):
                continue
            assert x is not None and y is not None and not math.isnan(x) and not math.isnan(y), (
                f"column {c} row {i}: {x} vs {y}"
            )
            assert abs(x - y) <= rel * max(1.0, abs(x), abs(y)), f"column {c} row {i}: {x} vs {y}"
