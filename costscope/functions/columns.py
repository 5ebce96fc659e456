"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Money is decimal: a decimal(18,6) quantity times a decimal(18,6) price is an exact
decimal(37,12), and sums of it stay exact. Rounding to six decimals happens last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY6 = "decimal(38,6)"
MONEY12 = "decimal(38,12)"

# Labels the reports put in place of NULL attribution fields.
UNKNOWN = "Unknown"
UNATTRIBUTED = "Unattributed"
NOT_AVAILABLE = "Not available"
POPULATED = "Populated"
MISSING = "Missing"
PRICED = "Priced"
MISSING_PRICE = "Missing price"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_cost(quantity: str | Column = "usage_quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price, unrounded; NULL when the price is NULL."""
    return _c(quantity) * _c(unit_price)


def round6(c: str | Column, dtype: str = MONEY6) -> Column:
    """Round half-up to six decimals (``round``, not banker's ``bround``)."""
    return F.round(_c(c), 6).cast(dtype)


def money12(c: str | Column) -> Column:
    """An exact cost sum at twelve decimals."""
    return _c(c).cast(MONEY12)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def ratio6(numerator: str | Column, denominator: str | Column) -> Column:
    """``ratio`` rounded half-up to six decimals."""
    return F.round(ratio(numerator, denominator), 6)


def relative_change(value: str | Column, baseline: str | Column) -> Column:
    """``(value - baseline) / baseline``, NULL when the baseline is 0 or either is NULL.

    This is a relative change against a baseline, not a statistical variance.
    """
    v, b = _c(value), _c(baseline)
    return ratio(v - b, b)


def sum_where(value: str | Column, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; other rows add 0.

    A NULL ``value`` on a qualifying row adds nothing, so the sum is NULL only when
    no row contributes a non-NULL term.
    """
    return F.sum(F.when(condition, _c(value)).otherwise(F.lit(0)))


def weighted_rate(cost: str | Column, quantity: str | Column) -> Column:
    """Ratio of sums (effective unit price); NULL when the quantity nets to zero."""
    return F.try_divide(F.sum(_c(cost)), F.sum(_c(quantity)))


def label(c: str | Column, text: str) -> Column:
    """Replace NULL with a label."""
    return F.coalesce(_c(c), F.lit(text))


def user_status(run_as: str | Column = "run_as") -> Column:
    return F.when(_c(run_as).isNull(), F.lit(MISSING)).otherwise(F.lit(POPULATED))


def price_status(matched: str | Column = "price_matched") -> Column:
    """'Priced' when a price row matched, even one whose price is NULL."""
    return F.when(_c(matched), F.lit(PRICED)).otherwise(F.lit(MISSING_PRICE))


def month_start(date_col: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(date_col), "month")


def week_start(date_col: str | Column) -> Column:
    """The Monday on or before a date (ISO weeks)."""
    return F.next_day(F.date_sub(_c(date_col), 7), "Mon")


def hour_utc(ts: str | Column) -> Column:
    """Truncate a timestamp to its clock hour in the session time zone (UTC)."""
    return F.date_trunc("hour", _c(ts))


# Unicode white space, for trimming identities the way people read them.
_OUTER_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(c), _OUTER_SPACE, "")


def normalize_identity(c: str | Column) -> Column:
    """Identity key: outer white space removed, lower-cased by Unicode rules."""
    return F.lower(strip_space(c))
