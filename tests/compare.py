"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

DECIMALS = 6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, DECIMALS)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalize(rows: Iterable) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    picked = rel.select(*[f'"{c}"' for c in columns]) if names != columns else rel
    return normalize(picked.fetchall())


def assert_same(actual: list[tuple], expected: list[tuple], name: str = "") -> None:
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"{name}: row {i} differs\n  got      {a}\n  expected {e}"
