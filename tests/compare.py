"""Compare a Spark result with a DuckDB result over the same Parquet tables, as multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("yellow_trips", "trip_feed_lines", "taxi_zones", "code_labels", "load_batches", "fleet_facts", "green_trips", "fhv_trips", "fhvhv_trips")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal,)):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not isinstance(v, type(pd.NaT)) else None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _is_missing(x) -> bool:
    if x is None or x is pd.NaT:
        return True
    if isinstance(x, (list, tuple, str, bytes)) or hasattr(x, "__len__"):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows with values normalised; null and NaN both read as missing after ``toPandas``."""
    out = [tuple(None if _is_missing(x) else _norm(x) for x in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
