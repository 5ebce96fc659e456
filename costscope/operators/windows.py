"""Calendar look-backs over sparse daily series, as range-frame windows.

A series has one row per date that had data; absent dates have no row. Ordering the
window by the day number and framing it by *range* (not rows) makes "the previous
calendar day" and "the previous seven calendar days" exact even across gaps, in one
pass, where a ``lag`` would silently pick the previous *row*.

Each window partitions by the series keys only, so one task holds one series; a
series has at most one row per date, so a partition is bounded by the calendar span,
never by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day_window(keys: list[str], date_col: str):
    return Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date_col)))


def prior_value(keys: list[str], date_col: str, value: str, days_back: int = 1) -> Column:
    """The series' ``value`` exactly ``days_back`` calendar days earlier; NULL if that date has no row."""
    w = _day_window(keys, date_col).rangeBetween(-days_back, -days_back)
    return F.max(F.col(value)).over(w)


def trailing_sum(keys: list[str], date_col: str, value: str, days: int) -> Column:
    """Sum of ``value`` over the ``days`` calendar days before each row (NULL if none)."""
    w = _day_window(keys, date_col).rangeBetween(-days, -1)
    return F.sum(F.col(value)).over(w)


def with_prior_day(daily: DataFrame, keys: list[str], date_col: str, value: str, out: str = "prior_day_value") -> DataFrame:
    """Attach the previous calendar day's value of each series."""
    return daily.withColumn(out, prior_value(keys, date_col, value, 1))


def with_trailing_avg(
    daily: DataFrame, keys: list[str], date_col: str, value: str, days: int = 7, out: str = "trailing_avg"
) -> DataFrame:
    """Attach the trailing average: the sum over the previous ``days`` dates divided by ``days``.

    Absent dates and NULL values count as 0, and the divisor is always ``days``.
    The current date is excluded.
    """
    total = F.coalesce(trailing_sum(keys, date_col, value, days), F.lit(0))
    return daily.withColumn(out, total / F.lit(days))


def running_total(keys: list[str], order_col: str, value: str) -> Column:
    """Cumulative sum of ``value`` up to and including the current row's ``order_col``."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(F.col(value)).over(w)
