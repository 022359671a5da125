"""Comparing a Spark result with rows from an independent DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["run_files", "log_lines", "geometries", "image_pairs", "bond_probes", "sweep_results", "top_captures",
          "capture_windows", "status_reports"]


def duck_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist") and not isinstance(v, str):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Spark rows equal the expected rows, matched by ``key``, floats within ``tol``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected rows lack columns {missing}"
    g = sorted(_rows(got, cols), key=lambda r: _key(r[: len(key)]))
    e = sorted(_rows(expected, cols), key=lambda r: _key(r[: len(key)]))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    idx = [cols.index(k) for k in key]
    gk = {tuple(_norm(r[i]) for i in idx): r for r in g}
    for r in e:
        k = tuple(r[i] for i in idx)
        assert k in gk, f"missing key {k}"
        for c, a, b in zip(cols, gk[k], r):
            assert _close(a, b, tol), f"{k} column {c}: {a!r} != {b!r}"
