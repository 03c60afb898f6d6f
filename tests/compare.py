"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ["raw_customers", "raw_tier_history", "raw_orders", "raw_web_events",
              "raw_order_changes", "raw_customer_changes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
        except (TypeError, ValueError):
            return str(v)
        if pd.isna(ts):
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "tolist"):
        return str(list(v.tolist()))
    if isinstance(v, (list, tuple)):
        return str(list(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def assert_same(spark_df, con, sql: str) -> None:
    left = spark_df.toPandas()
    right = con.sql(sql).df()
    assert list(left.columns) == list(right.columns)
    a, b = rows(left), rows(right)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
