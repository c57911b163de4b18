"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _elem_key(x):
    if x is None:
        return (0, 0, "")
    if isinstance(x, bool):
        return (1, int(x), "")
    if isinstance(x, (int, float)):
        return (1, x, "")
    if isinstance(x, dt.datetime):
        return (2, x.timestamp(), "")
    if isinstance(x, dt.date):
        return (2, x.toordinal(), "")
    if isinstance(x, str):
        return (3, 0, x)
    return (4, 0, repr(x))


def _key(row):
    return tuple(_elem_key(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_rel_or_rows, columns=None):
    """Assert a Spark DataFrame and DuckDB rows hold the same multiset of rows."""
    columns = columns or spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    want_rows = duck_rel_or_rows.fetchall() if hasattr(duck_rel_or_rows, "fetchall") else duck_rel_or_rows
    want = sorted((tuple(_norm(x) for x in r) for r in want_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
