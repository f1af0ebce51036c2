"""Shared helpers for the test suite: table folders, DuckDB reference runs and
row-set comparison with a floating-point tolerance."""

from __future__ import annotations

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "tracksift" / "plans" / "sql"


def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


def sf_dir(sf: str) -> str:
    return f"{data_root()}/sf{sf}"


def odd_dir() -> str:
    return f"{data_root()}/odd"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9, ordered: bool = False):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 9, ordered: bool = False):
    a = normalise(actual, digits, ordered)
    e = normalise(expected, digits, ordered)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
