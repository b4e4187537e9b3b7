"""Order-insensitive comparison of a Spark result with a DuckDB result.

Floats are compared with a small relative tolerance: the two engines may sum
in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, round(float(v), 4))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, label: str = ""):
    a = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(duck_rows, key=lambda r: tuple(_key(v) for v in r))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) == len(b) and not bad:
        return
    raise AssertionError(
        f"{label}: {len(a)} spark rows vs {len(b)} sql rows; first differences:\n"
        + "\n".join(f"  spark {x}\n  sql   {y}" for x, y in bad[:5])
    )
