"""Row comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if v is None:
        return ("null", 0)
    return (type(v).__name__, v)


def _close(a, b, rel: float) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def normalized_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]


def _sort_key(row):
    return tuple((k, repr(v)) for k, v in row)


def mismatch(actual, expected, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the row lists agree, else a short description of the first difference."""
    a, e = normalized_rows(actual), normalized_rows(expected)
    if len(a) != len(e):
        return f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            return f"row {i}: {ra} != {re_}"
    return None
