"""Order-insensitive comparison of Spark rows with DuckDB rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row

RTOL = 1e-6
ATOL = 1e-9


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return ("f", round(x, 6) if math.isfinite(x) else str(x))
        if isinstance(x, tuple):
            return ("t", tuple(k(y) for y in x))
        return (type(x).__name__, "" if x is None else x)
    return k(row)


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=RTOL, abs_tol=ATOL)
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((normalize(r) for r in spark_rows), key=_sort_key)
    b = sorted((normalize(tuple(r)) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} against {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y):
            return False, f"first difference: {str(x)[:300]} against {str(y)[:300]}"
    return True, ""
