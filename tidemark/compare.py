"""Compare two results as multisets of rows.

Values are normalised before hashing: arrays and structs become canonical
text, dates and timestamps their ISO form, floats are rounded.  Used by the
tests to hold a Spark job against its reference SQL.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return json.dumps([_norm(v) for v in list(value)], sort_keys=True, default=str)
    if isinstance(value, dict):
        return json.dumps({str(k): _norm(v) for k, v in value.items()}, sort_keys=True, default=str)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (np.bool_, bool)):
        return bool(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (float, np.floating, Decimal)):
        return round(float(value), 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        if (value.hour, value.minute, value.second, value.microsecond) == (0, 0, 0, 0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if pd.isna(value) if not isinstance(value, (str, int)) else False:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    lower = {c.lower(): c for c in frame.columns}
    picked = [lower[c.lower()] for c in columns]
    return Counter(tuple(_norm(v) for v in row) for row in frame[picked].itertuples(index=False, name=None))


def diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str], limit: int = 5) -> list[str]:
    """Differences between two results over ``columns`` (empty when equal)."""
    a, b = rows_of(left, columns), rows_of(right, columns)
    out = []
    only_a, only_b = a - b, b - a
    if only_a or only_b:
        out.append(f"{sum(only_a.values())} rows only in the first, {sum(only_b.values())} only in the second")
        out += [f"  first : {r}" for r in list(only_a)[:limit]]
        out += [f"  second: {r}" for r in list(only_b)[:limit]]
    return out
