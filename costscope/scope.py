"""Report scope: the rolling date window, the product and an optional workspace.

Every report is computed for one ``Scope``. The window is ``days`` calendar dates
ending with ``as_of`` inclusive, tested against the stored date column (never a
function of it), so Spark can prune date partitions and push the bounds to Parquet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Parameters shared by the reports.

    ``as_of`` defaults to today's UTC date, resolved once when the scope is built.
    ``workspace_id`` of ``None`` means every workspace.
    """

    as_of: dt.date | None = None
    days: int = 30
    product: str = "ASSISTANT"
    workspace_id: str | None = None

    def __post_init__(self) -> None:
        if self.as_of is None:
            object.__setattr__(self, "as_of", dt.datetime.now(dt.timezone.utc).date())
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if self.days < 1:
            raise ValueError("days must be at least 1")

    def start(self, warmup_days: int = 0) -> dt.date:
        """First date of the window, moved back by ``warmup_days``."""
        return self.as_of - dt.timedelta(days=self.days - 1 + warmup_days)

    def end_exclusive(self) -> dt.date:
        """The day after ``as_of``."""
        return self.as_of + dt.timedelta(days=1)

    def key(self) -> str:
        """A stable text form, used to name the tables written for this scope."""
        ws = self.workspace_id if self.workspace_id is not None else "all"
        return f"{self.product}_{self.as_of.isoformat()}_{self.days}d_{ws}"


def date_between(date_col: str | Column, start: dt.date, end_exclusive: dt.date) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (c >= F.lit(start)) & (c < F.lit(end_exclusive))


def in_window(df: DataFrame, date_col: str, scope: Scope, warmup_days: int = 0) -> DataFrame:
    """Keep rows with ``as_of - (days-1) - warmup_days <= date_col < as_of + 1``."""
    return df.where(date_between(date_col, scope.start(warmup_days), scope.end_exclusive()))


def in_workspace(df: DataFrame, workspace_id: str | None) -> DataFrame:
    """One workspace, or every workspace when ``workspace_id`` is ``None``.

    The predicate is only added when a workspace is set, so the unscoped plan has
    no always-true filter.
    """
    if workspace_id is None:
        return df
    return df.where(F.col("workspace_id") == F.lit(workspace_id))


def for_product(df: DataFrame, product: str, surface: str | None = None) -> DataFrame:
    """Equality on the billing product and, optionally, on the flattened surface."""
    out = df.where(F.col("billing_origin_product") == F.lit(product))
    if surface is not None:
        out = out.where(F.col("surface") == F.lit(surface))
    return out


def scope_usage(usage_flat: DataFrame, scope: Scope, warmup_days: int = 0) -> DataFrame:
    """Product, window and workspace filters on flattened usage."""
    out = for_product(usage_flat, scope.product)
    out = in_window(out, "usage_date", scope, warmup_days)
    return in_workspace(out, scope.workspace_id)


def scope_activity(activity: DataFrame, scope: Scope) -> DataFrame:
    """Window and workspace filters on the event log; events carry no product."""
    out = in_window(activity, "event_date", scope)
    return in_workspace(out, scope.workspace_id)
