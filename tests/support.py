"""Test helpers: DuckDB over the same Parquet tables, and row-set comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if (v.hour, v.minute, v.second) == (0, 0, 0) else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def compare(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two row sets with the same columns, matched on ``keys``."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    columns = list(expected.columns)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    key_idx = [columns.index(k) for k in keys]
    a_rows = {tuple(_key([r[i] for i in key_idx])): r for r in _rows(actual, columns)}
    e_rows = {tuple(_key([r[i] for i in key_idx])): r for r in _rows(expected, columns)}
    if len(a_rows) != len(actual):
        problems.append("actual has repeated keys")
    for k, e in e_rows.items():
        a = a_rows.get(k)
        if a is None:
            problems.append(f"missing row {e}")
        else:
            for c, x, y in zip(columns, a, e):
                if not _same(x, y, rel):
                    problems.append(f"key {[e[i] for i in key_idx]} column {c}: {x!r} vs {y!r}")
        if len(problems) > 12:
            break
    for k, a in a_rows.items():
        if k not in e_rows:
            problems.append(f"extra row {a}")
        if len(problems) > 12:
            break
    return problems
