"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    s, d = normalise(spark_rows), normalise(duck_rows)
    assert len(s) == len(d), f"{label}: {len(s)} Spark rows vs {len(d)} reference rows"
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b), f"{label}: row {i} width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y), f"{label}: row {i} column {j}: {a} != {b}"
