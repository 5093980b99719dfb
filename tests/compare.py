"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return tuple(v) if isinstance(v, list) else v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 9, ordered: bool = False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    if ca != cb and len(a) == len(b) and _close_when_sorted(spark_rows, duck_rows):
        return
    if ca != cb:
        only_a = list((ca - cb).items())[:5]
        only_b = list((cb - ca).items())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}")


def _sort_key(r):
    return tuple((0, "") if v is None else (1, round(float(v), 4)) if isinstance(v, (float, decimal.Decimal))
                 else (2, str(v)) for v in r)


def _close(x, y) -> bool:
    if isinstance(x, (float, decimal.Decimal)) and isinstance(y, (float, decimal.Decimal)):
        x, y = float(x), float(y)
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x, 9) == _norm(y, 9)


def _close_when_sorted(a_rows, b_rows) -> bool:
    a = sorted(a_rows, key=_sort_key)
    b = sorted(b_rows, key=_sort_key)
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))
