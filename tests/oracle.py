"""Comparison of a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute("CREATE VIEW {} AS SELECT * FROM read_parquet('{}')".format(name, path))
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") or isinstance(v, str):
        if not isinstance(v, str) and pd.isna(v):
            return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _naive(a) == _naive(b)
    return a == b


def _naive(v) -> pd.Timestamp:
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    """Asserts both frames hold the same rows (matched on ``keys``) and values."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), "row counts differ: {} vs {}".format(len(got), len(want))
    g = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in keys): r for _, r in want.iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), "keys differ: {}".format(list(set(g) ^ set(w))[:5])
    bad = []
    for k, row in g.items():
        for c in got.columns:
            if not _same(row[c], w[k][c], tol):
                bad.append((k, c, row[c], w[k][c]))
    assert not bad, "{} mismatches, first: {}".format(len(bad), bad[:5])
