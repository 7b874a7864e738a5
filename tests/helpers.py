"""Comparison helpers for Spark results against DuckDB or brute-force answers."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    """Comparable form of a cell: NULL and NaN both become None (pandas cannot
    tell them apart in nullable integer columns), decimals become floats."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (not isinstance(x, (list, dict, str, tuple))
                                                   and pd.isna(x)))
                         else _norm(x) for x in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Both frames hold the same rows (matched on ``key``), numbers within ``tol``."""
    columns = columns or list(expected.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual[columns].sort_values(key).reset_index(drop=True)
    e = expected[columns].sort_values(key).reset_index(drop=True)
    ra, re_ = rows_of(a, columns), rows_of(e, columns)
    bad = [(x, y) for x, y in zip(ra, re_) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
