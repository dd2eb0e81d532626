"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _sortable(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, f"{x:030.10f}" if x >= 0 else f"-{-x:029.10f}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(left, right, tol=1e-9, what=""):
    assert len(left) == len(right), f"{what}: {len(left)} rows vs {len(right)}"
    ls = sorted(left, key=_sortable)
    rs = sorted(right, key=_sortable)
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert len(a) == len(b), f"{what}: width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y, tol), f"{what}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
