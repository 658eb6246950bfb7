"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and pd.isna(v) and not math.isnan(v)) else None for v in rec))
    return out


def spark_rows(df) -> pd.DataFrame:
    """A Spark DataFrame as a pandas frame of plain Python values (None stays None)."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object)


def _clean(v):
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "is_integer") and isinstance(v, float) is False and hasattr(v, "as_integer_ratio"):
        return float(v)
    try:
        if pd.isna(v) and not isinstance(v, float):
            return None
    except (TypeError, ValueError):
        pass
    return _norm(v)


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9
) -> None:
    """Same column names, same rows (matched by ``key`` or by full content)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = [tuple(_clean(v) for v in r) for r in actual[cols].itertuples(index=False, name=None)]
    e_rows = [tuple(_clean(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    if key:
        idx = [cols.index(k) for k in key]
        a_map = {tuple(r[i] for i in idx): r for r in a_rows}
        e_map = {tuple(r[i] for i in idx): r for r in e_rows}
        assert len(a_map) == len(a_rows), "duplicate keys in actual"
        assert set(a_map) == set(e_map), f"keys differ: {sorted(set(a_map) ^ set(e_map), key=str)[:5]}"
        pairs = [(a_map[k], e_map[k]) for k in e_map]
    else:
        pairs = list(zip(sorted(a_rows, key=_sort_key), sorted(e_rows, key=_sort_key)))
    bad = []
    for a, e in pairs:
        for c, x, y in zip(cols, a, e):
            if not _close(x, y, rel, abs_):
                bad.append((c, x, y, a[:2]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
