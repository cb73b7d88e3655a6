"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

from eventlens.schemas import RAW_TABLES


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        first = s.dropna().iloc[0] if s.notna().any() else None
        if s.dtype == object and isinstance(first, datetime.date):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").astype("Int64")
            s = s.where(df[col].reset_index(drop=True).notna().values, pd.NA)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else str(v))
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = s.astype("Int64")
        out[col] = s
    cols = list(out.columns)
    return out.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    got = normalise(spark_df.toPandas())
    want = normalise(run_sql(tables_dir, sql))
    assert list(got.columns) == list(want.columns), (got.columns, want.columns)
    assert len(got) == len(want), (len(got), len(want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    return len(got)
