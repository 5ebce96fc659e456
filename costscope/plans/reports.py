"""The eight cost reports, as lazy DataFrame plans over flattened inputs.

Inputs are the flattened usage (``flatten_usage``), flattened prices
(``flatten_prices``) and the event log (``select_activity``). Every report applies
the scope's product, date window and workspace filters before anything else, so the
bounds reach the Parquet scan. Reports that keep unpriced usage use a left price
join; reports that rank or trend cost use an inner one. Sums use unrounded values;
rounding to six decimals is the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import (
    NOT_AVAILABLE,
    UNATTRIBUTED,
    UNKNOWN,
    hour_utc,
    label,
    price_status,
    ratio,
    ratio6,
    relative_change,
    round6,
    sum_where,
    user_status,
)
from costscope.operators.pricing import price_usage
from costscope.operators.ranking import pivot_by_rank, stack_dimensions, top_n_per_group
from costscope.operators.reconcile import reconcile
from costscope.operators.windows import prior_value, trailing_sum
from costscope.scope import Scope, for_product, scope_activity, scope_usage

# Always attached to the cost-beside-activity report: the match is by user,
# workspace and hour only, and cannot attribute cost to sessions.
ATTRIBUTION_LIMIT = "Heuristic user/workspace/hour context only - not session attribution"


def priced_in_scope(
    usage: DataFrame,
    prices: DataFrame,
    scope: Scope,
    how: str,
    warmup_days: int = 0,
    surface: str | None = None,
) -> DataFrame:
    """In-scope usage joined to its point-in-time price, with ``list_cost``."""
    scoped = scope_usage(usage, scope, warmup_days)
    if surface is not None:
        scoped = for_product(scoped, scope.product, surface)
    return price_usage(scoped, prices, how=how)


def billing_records(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Every in-scope record with its matching price and rounded cost, newest first.

    One row per (record row, matching price row); an unpriced record appears once
    with NULL price columns. No NULL is relabelled.
    """
    p = priced_in_scope(usage, prices, scope, "left")
    out = p.select(
        "record_id",
        "usage_start_time",
        "usage_end_time",
        "usage_date",
        "ingestion_date",
        "account_id",
        "workspace_id",
        F.col("run_as").alias("user_name"),
        "created_by",
        "owned_by",
        "run_by",
        "surface",
        "channel",
        "agent_id",
        "offering_type",
        "cloud",
        "sku_name",
        "usage_unit",
        "usage_type",
        "record_type",
        "usage_quantity",
        "currency_code",
        F.col("unit_price").alias("effective_list_unit_price"),
        round6("list_cost").alias("list_cost"),
    )
    return out.orderBy(F.col("usage_start_time").desc_nulls_last(), F.col("list_cost").desc_nulls_last())


HOURLY_DETAIL_KEYS = [
    "usage_date",
    "usage_hour_utc",
    "account_id",
    "workspace_id",
    "attributed_user_name",
    "user_name",
    "user_attribution_status",
    "surface",
    "channel",
    "agent_id",
    "offering_type",
    "cloud",
    "sku_name",
    "usage_unit",
    "usage_type",
    "record_type",
    "currency_code",
    "price_status",
]


def hourly_totals(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """``hourly_detail`` before rounding."""
    p = priced_in_scope(usage, prices, scope, "left")
    labelled = p.select(
        "usage_date",
        hour_utc("usage_start_time").alias("usage_hour_utc"),
        "account_id",
        "workspace_id",
        F.col("run_as").alias("attributed_user_name"),
        label("run_as", UNATTRIBUTED).alias("user_name"),
        user_status("run_as").alias("user_attribution_status"),
        label("surface", UNKNOWN).alias("surface"),
        label("channel", UNKNOWN).alias("channel"),
        label("agent_id", NOT_AVAILABLE).alias("agent_id"),
        label("offering_type", UNKNOWN).alias("offering_type"),
        "cloud",
        "sku_name",
        "usage_unit",
        label("usage_type", UNKNOWN).alias("usage_type"),
        "record_type",
        label("currency_code", UNKNOWN).alias("currency_code"),
        price_status("price_matched").alias("price_status"),
        "usage_quantity",
        "list_cost",
    )
    return labelled.groupBy(*HOURLY_DETAIL_KEYS).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )


def hourly_detail(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Hourly totals over eighteen attribution, SKU and price-status keys, unpriced usage kept.

    Labels replace NULLs before grouping, so a stored 'Unknown' merges with NULL.
    """
    grouped = hourly_totals(usage, prices, scope)
    return grouped.select(
        *HOURLY_DETAIL_KEYS,
        "billing_records",
        round6("usage_quantity").alias("usage_quantity"),
        round6("list_cost").alias("list_cost"),
    )


# Leaderboard dimension types, in output order.


def top_cost_drivers(
    usage: DataFrame, prices: DataFrame, scope: Scope, n: int = 15
) -> DataFrame:
    """Six cost leaderboards side by side, aligned by rank, with shares of each total.

    Priced usage only. Users default to 'Unattributed', surfaces and channels to
    'Unknown'; records without an agent are left out of the agent board only.
    Ranks use unrounded cost (NULL last), ties by value; shares come before the cut.
    """
    p = priced_in_scope(usage, prices, scope, "inner")
    long = stack_dimensions(
        p,
        {
            "User": label("run_as", UNATTRIBUTED),
            "Workspace": F.col("workspace_id"),
            "Surface": label("surface", UNKNOWN),
            "Channel": label("channel", UNKNOWN),
            "Agent or space ID": F.col("agent_id"),
            "SKU": F.col("sku_name"),
        },
        ["usage_quantity", "list_cost"],
        drop_null=("Agent or space ID",),
    )
    per_value = long.groupBy("dimension_type", "dimension_value").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )
    # Six dimension types at most: the totals are a six-row broadcast.
    totals = per_value.groupBy("dimension_type").agg(F.sum("list_cost").alias("_total"))
    shared = per_value.join(F.broadcast(totals), "dimension_type").withColumn(
        "share_of_cost", ratio(F.col("list_cost"), F.col("_total"))
    )
    ranked = top_n_per_group(shared, ["dimension_type"], "list_cost", "dimension_value", n, "driver_rank")
    wide = pivot_by_rank(
        ranked,
        "driver_rank",
        "dimension_type",
        [
            ("top_user", "User", "dimension_value"),
            ("top_user_cost", "User", "list_cost"),
            ("top_user_share", "User", "share_of_cost"),
            ("top_workspace", "Workspace", "dimension_value"),
            ("top_workspace_cost", "Workspace", "list_cost"),
            ("top_workspace_share", "Workspace", "share_of_cost"),
            ("top_agent_or_space_id", "Agent or space ID", "dimension_value"),
            ("top_agent_or_space_cost", "Agent or space ID", "list_cost"),
            ("top_agent_or_space_share", "Agent or space ID", "share_of_cost"),
            ("top_sku", "SKU", "dimension_value"),
            ("top_sku_cost", "SKU", "list_cost"),
            ("top_surface", "Surface", "dimension_value"),
            ("top_surface_cost", "Surface", "list_cost"),
            ("top_channel", "Channel", "dimension_value"),
            ("top_channel_cost", "Channel", "list_cost"),
        ],
    )
    money = {c for c in wide.columns if c.endswith("_cost")}
    shares = {c for c in wide.columns if c.endswith("_share")}
    cols = [F.col("driver_rank").cast("int").alias("driver_rank")]
    for c in wide.columns[1:]:
        if c in money:
            cols.append(round6(c).alias(c))
        elif c in shares:
            cols.append(F.round(F.col(c), 6).alias(c))
        else:
            cols.append(F.col(c))
    return wide.select(*cols).orderBy("driver_rank")


def daily_series(
    usage: DataFrame, prices: DataFrame, scope: Scope, baseline_days: int = 7
) -> DataFrame:
    """Unrounded daily series per (usage_date, surface, channel) with both baselines.

    Scans ``baseline_days`` extra dates before the window as warm-up and trims them
    only after the look-back windows are computed.
    """
    p = priced_in_scope(usage, prices, scope, "inner", warmup_days=baseline_days)
    daily = p.groupBy(
        "usage_date",
        label("surface", UNKNOWN).alias("surface"),
        label("channel", UNKNOWN).alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_distinct("workspace_id").alias("distinct_workspaces"),
        F.count_distinct("run_as").alias("distinct_users"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )
    keys = ["surface", "channel"]
    with_base = daily.select(
        "*",
        prior_value(keys, "usage_date", "list_cost", 1).alias("prior_day_cost"),
        F.coalesce(trailing_sum(keys, "usage_date", "list_cost", baseline_days), F.lit(0)).alias("_trailing_sum"),
    )
    trimmed = with_base.where(F.col("usage_date") >= F.lit(scope.start()))
    # (cost - S/d) / (S/d) == (d*cost - S) / S: exact in decimal until the final division.
    trailing = F.col("_trailing_sum")
    return trimmed.select(
        *[c for c in daily.columns],
        "prior_day_cost",
        (trailing / F.lit(baseline_days)).alias("prior_7d_avg_cost"),
        relative_change(F.col("list_cost") * F.lit(baseline_days), trailing).alias("variance_vs_prior_7d"),
    )


def _round_trend(df: DataFrame) -> DataFrame:
    return df.select(
        "usage_date",
        "surface",
        "channel",
        "billing_records",
        "distinct_workspaces",
        "distinct_users",
        round6("usage_quantity").alias("usage_quantity"),
        round6("list_cost").alias("list_cost"),
        round6("prior_day_cost").alias("prior_day_cost"),
        round6("prior_7d_avg_cost").alias("prior_7d_avg_cost"),
        F.round("variance_vs_prior_7d", 6).alias("variance_vs_prior_7d"),
    )


def daily_trend(
    usage: DataFrame, prices: DataFrame, scope: Scope, baseline_days: int = 7
) -> DataFrame:
    """Daily priced cost per surface and channel against the prior calendar day and a trailing average."""
    return _round_trend(daily_series(usage, prices, scope, baseline_days))


def cost_spike_flags(
    usage: DataFrame,
    prices: DataFrame,
    scope: Scope,
    baseline_days: int = 7,
    threshold: float = 1.0,
    min_cost: float = 0.0,
) -> DataFrame:
    """Days whose cost rose more than ``threshold`` (relative) above the trailing average."""
    s = daily_series(usage, prices, scope, baseline_days)
    flagged = s.where(
        F.col("variance_vs_prior_7d").isNotNull()
        & (F.col("variance_vs_prior_7d") > F.lit(threshold))
        & (F.col("list_cost") >= F.lit(min_cost))
    )
    return flagged.select(
        "usage_date",
        "surface",
        "channel",
        round6("list_cost").alias("list_cost"),
        round6("prior_7d_avg_cost").alias("prior_7d_avg_cost"),
        F.round("variance_vs_prior_7d", 6).alias("variance_vs_prior_7d"),
    )


def coverage_counts(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """``metadata_coverage``'s counts and unrounded costs."""
    p = priced_in_scope(usage, prices, scope, "left")
    return p.groupBy(
        "usage_date",
        "workspace_id",
        label("surface", UNKNOWN).alias("surface"),
        label("channel", UNKNOWN).alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_if(F.col("run_as").isNotNull()).alias("records_with_user"),
        F.count_if(F.col("run_as").isNull()).alias("records_without_user"),
        F.count_if(F.col("agent_id").isNotNull()).alias("records_with_agent_id"),
        F.count_if(F.col("price_matched")).alias("records_with_price"),
        F.count_distinct("run_as").alias("distinct_users"),
        F.count_distinct("agent_id").alias("distinct_agent_ids"),
        F.sum("list_cost").alias("list_cost"),
        sum_where("list_cost", F.col("run_as").isNull()).alias("unattributed_list_cost"),
    )


def metadata_coverage(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Per day, workspace, surface and channel: user, agent and price coverage, and unattributed cost."""
    g = coverage_counts(usage, prices, scope)
    return g.select(
        "usage_date",
        "workspace_id",
        "surface",
        "channel",
        "billing_records",
        "records_with_user",
        "records_without_user",
        "records_with_agent_id",
        "records_with_price",
        "distinct_users",
        "distinct_agent_ids",
        ratio6("records_with_user", "billing_records").alias("user_coverage_ratio"),
        ratio6("records_with_agent_id", "billing_records").alias("agent_id_coverage_ratio"),
        ratio6("records_with_price", "billing_records").alias("price_coverage_ratio"),
        round6("list_cost").alias("list_cost"),
        round6("unattributed_list_cost").alias("unattributed_list_cost"),
    )


def hourly_activity(activity: DataFrame, scope: Scope) -> DataFrame:
    """Interaction counts per hour, workspace, user and client; text compared as stored."""
    a = scope_activity(activity, scope)
    return a.groupBy(
        "event_date",
        hour_utc("event_time").alias("event_hour_utc"),
        "account_id",
        "workspace_id",
        F.col("initiated_by").alias("user_name"),
        label("user_agent", UNKNOWN).alias("user_agent"),
    ).agg(F.count(F.lit(1)).alias("assistant_events"))


def surface_cost_by_hour(
    usage: DataFrame, prices: DataFrame, scope: Scope, code_surface: str, user_col=None
) -> DataFrame:
    """Priced cost of one surface per (hour, workspace, user)."""
    p = priced_in_scope(usage, prices, scope, "inner", surface=code_surface)
    user = F.col("run_as") if user_col is None else user_col(F.col("run_as"))
    return p.groupBy(
        hour_utc("usage_start_time").alias("activity_hour_utc"),
        "workspace_id",
        user.alias("user_name"),
    ).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )


def activity_by_hour(activity: DataFrame, scope: Scope, user_col=None) -> DataFrame:
    """In-scope interaction counts per (hour, workspace, user)."""
    a = scope_activity(activity, scope)
    user = F.col("initiated_by") if user_col is None else user_col(F.col("initiated_by"))
    return a.groupBy(
        hour_utc("event_time").alias("activity_hour_utc"),
        "workspace_id",
        user.alias("user_name"),
    ).agg(F.count(F.lit(1)).alias("assistant_events"))


def cost_activity_context(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    code_surface: str = "CODE",
) -> DataFrame:
    """One surface's priced cost beside activity per user, workspace and hour (heuristic).

    Users match by plain equality, so NULL users never match and an hour may hold
    a cost-only and an activity-only NULL-user row.
    """
    cost = surface_cost_by_hour(usage, prices, scope, code_surface)
    events = activity_by_hour(activity, scope)
    both = reconcile(
        cost,
        events,
        [(k, k, k) for k in ("activity_hour_utc", "workspace_id", "user_name")],
        {"billing_records": 0, "usage_quantity": 0, "list_cost": 0},
        {"assistant_events": 0},
    )
    return both.select(
        "activity_hour_utc",
        "workspace_id",
        "user_name",
        F.col("billing_records").cast("bigint").alias("billing_records"),
        round6("usage_quantity").alias("usage_quantity"),
        round6("list_cost").alias("list_cost"),
        F.col("assistant_events").cast("bigint").alias("assistant_events"),
        F.lit(ATTRIBUTION_LIMIT).alias("attribution_limit"),
    )


SKU_DAILY_KEYS = [
    "usage_date",
    "account_id",
    "workspace_id",
    "product",
    "channel",
    "offering_type",
    "sku_name",
    "usage_unit",
    "usage_type",
    "record_type",
    "currency_code",
    "price_status",
]


def sku_daily_totals(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """``sku_daily_billing`` before rounding and the unit-price ratio."""
    p = priced_in_scope(usage, prices, scope, "left")
    return p.groupBy(
        "usage_date",
        "account_id",
        "workspace_id",
        label("surface", UNKNOWN).alias("product"),
        label("channel", UNKNOWN).alias("channel"),
        label("offering_type", UNKNOWN).alias("offering_type"),
        "sku_name",
        "usage_unit",
        label("usage_type", UNKNOWN).alias("usage_type"),
        "record_type",
        label("currency_code", UNKNOWN).alias("currency_code"),
        price_status("price_matched").alias("price_status"),
    ).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_distinct("run_as").alias("distinct_billed_users"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )


def sku_daily_billing(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Daily SKU totals with billed users and effective unit price, unpriced usage kept.

    ``product`` is the record's surface (the assistant product it was used through).
    """
    g = sku_daily_totals(usage, prices, scope)
    return g.select(
        *SKU_DAILY_KEYS,
        "billing_records",
        "distinct_billed_users",
        round6("usage_quantity").alias("usage_quantity"),
        round6("list_cost").alias("list_cost"),
        round6(F.try_divide(F.col("list_cost"), F.col("usage_quantity"))).alias("effective_unit_price"),
    )
