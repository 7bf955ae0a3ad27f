"""Compare a Spark job with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd

ORACLE_DIR = os.path.join(os.path.dirname(__file__), "..", "wastelytics", "plans", "oracles")


def oracle_sql(name: str) -> str:
    with open(os.path.join(ORACLE_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def _num(v):
    return float(v) if isinstance(v, int) and not isinstance(v, bool) else v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_num(_norm(v)) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, bool):
            out.append((0, "bool", int(v)))
        elif isinstance(v, (int, float)):
            out.append((0, "num", float(v)))
        else:
            out.append((0, type(v).__name__, v))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            assert _close(x, y, rel), f"row {i} column {col}: {x!r} != {y!r}\n got {a}\nwant {b}"
    return len(g)
