"""Comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        v = (v.tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal ``expected`` on its columns, matched by key."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert set(cols) <= set(got.columns), f"missing columns {set(cols) - set(got.columns)}"
    assert list(got.columns) == cols, f"column order {list(got.columns)} != {cols}"
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    assert len(g) == len(got), "key is not unique in the result"
    for _, row in expected.iterrows():
        k = tuple(_norm(row[c]) for c in key)
        assert k in g, f"missing key {k}"
        other = g[k]
        for c in cols:
            a, b = _norm(other[c]), _norm(row[c])
            assert _close(a, b, tol), f"key {k} column {c}: {a!r} != {b!r}"
