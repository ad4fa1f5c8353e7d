"""Comparison of a Spark result with a DuckDB result, row by row on a key."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    import datetime as dt

    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _eq(a, b, tol):
    if a is None or b is None:
        if isinstance(a, float) and math.isnan(a):
            a = None
        if isinstance(b, float) and math.isnan(b):
            b = None
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_eq(a[k], b[k], tol) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[dict]:
    out = []
    for rec in pdf[columns].to_dict("records"):
        out.append({k: _norm_value(v) for k, v in rec.items()})
    return out


def assert_match(spark_df, duck_rel, key: list[str], tol: float = 1e-9, columns: list[str] | None = None):
    """Assert that both results hold the same rows (matched on key) and columns."""
    sp = spark_df.toPandas()
    dk = duck_rel.df()
    cols = columns or list(sp.columns)
    assert set(cols) <= set(dk.columns), (cols, list(dk.columns))
    srows = {tuple(r[k] for k in key): r for r in rows_of(sp, cols)}
    drows = {tuple(r[k] for k in key): r for r in rows_of(dk, cols)}
    assert len(srows) == len(sp), "key is not unique in the Spark result"
    missing = set(drows) - set(srows)
    extra = set(srows) - set(drows)
    assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
    bad = []
    for k, d in drows.items():
        s = srows[k]
        for c in cols:
            if not _eq(s[c], d[c], tol):
                bad.append((k, c, s[c], d[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:3]}"
