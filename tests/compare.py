"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, con, sql: str, rel_tol: float = 1e-9):
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (c, g, e)
            else:
                assert a == b, (c, g, e)
