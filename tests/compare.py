"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_records", "tlc_records", "silver_trips", "zone_day_metrics", "quality_results",
          "run_summaries", "run_attempts")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _none_if_missing(v):
    if isinstance(v, (list, tuple, np.ndarray, dict, float)):
        return v
    return None if v is pd.NaT or v is pd.NA or v is None else v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(_none_if_missing(v)) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b, tol_abs: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=max(1e-9, tol_abs))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol_abs) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], *, rounded_places: int | None = None) -> None:
    """Same columns, same multiset of rows; doubles match to 1e-9 relative.

    ``rounded_places`` allows one unit in the last kept place, for values that
    lie on a rounding tie in one engine and just off it in the other.
    """
    columns, expected_rows = expected
    assert list(spark_df.columns) == list(columns), (list(spark_df.columns), list(columns))
    g = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    tol = 1.0001 * 10 ** -rounded_places if rounded_places is not None else 0.0
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
