"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

# Costs and ratios are rounded to six decimals; a half-way tie may round either way
# when one side computes in binary floating point.
ABS_TOL = 1.5e-6
REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{v:+.4e}" if not math.isnan(v) else "nan"))
        else:
            out.append((3, str(v)))
    return out


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def differences(spark_rows, reference_rows, columns, limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows (empty when equal)."""
    left, right = normalise(spark_rows), normalise(reference_rows)
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    out = []
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            if not same_value(x, y):
                out.append(f"row {i} column {c}: {x!r} != {y!r}")
                break
        if len(out) >= limit:
            break
    return out
