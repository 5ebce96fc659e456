"""The building blocks of the reports, each applied on its own to the whole tables.

Every report is a composition of these operators; running one alone over the full
billing, price and event tables shows what it contributes and lets it be checked
by itself. "Priced rows" are the product's billing rows of every date joined to
their point-in-time price (``how`` says whether unpriced rows stay).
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
    money12,
    price_status,
    ratio,
    relative_change,
    sum_where,
    user_status,
    weighted_rate,
)
from costscope.operators.pricing import join_effective, price_usage
from costscope.operators.ranking import (
    pivot_by_rank,
    rank_column,
    stack_dimensions,
    top_n_per_group,
    with_group_share,
)
from costscope.operators.reconcile import reconcile
from costscope.operators.windows import with_prior_day, with_trailing_avg
from costscope.scope import Scope, for_product, in_window, in_workspace


def _priced(usage: DataFrame, prices: DataFrame, product: str, how: str) -> DataFrame:
    return price_usage(for_product(usage, product), prices, how=how)


# ---------------------------------------------------------------- filters and labels


def rolling_window_filter(usage: DataFrame, scope: Scope) -> DataFrame:
    """Rows whose usage date lies in the scope's window (every product and workspace)."""
    return in_window(usage, "usage_date", scope).select("record_id", "workspace_id", "usage_date", "record_type")


def workspace_filter(usage: DataFrame, workspace_id: str | None = None) -> DataFrame:
    """Rows of one workspace, or of every workspace when ``workspace_id`` is None."""
    return in_workspace(usage, workspace_id).select("record_id", "workspace_id", "usage_date")


def product_filter(usage: DataFrame, product: str = "ASSISTANT", surface: str | None = None) -> DataFrame:
    """Rows of one billed product, optionally of one surface."""
    return for_product(usage, product, surface).select("record_id", "billing_origin_product", "surface")


def label_missing(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """The product's attribution fields with their NULLs replaced by the reports' labels."""
    return for_product(usage, product).select(
        "record_id",
        label("run_as", UNATTRIBUTED).alias("user_name"),
        label("surface", UNKNOWN).alias("surface"),
        label("channel", UNKNOWN).alias("channel"),
        label("agent_id", NOT_AVAILABLE).alias("agent_id"),
        label("offering_type", UNKNOWN).alias("offering_type"),
    )


def status_flags(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """User and price status of every priced row (unpriced rows kept)."""
    p = _priced(usage, prices, product, "left")
    return p.select(
        "record_id",
        "currency_code",
        user_status("run_as").alias("user_status"),
        price_status("price_matched").alias("price_status"),
    )


def list_cost(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Exact, unrounded quantity times unit price of every priced row (unpriced rows kept)."""
    p = _priced(usage, prices, product, "left")
    return p.select("record_id", "currency_code", "usage_quantity", "unit_price", "list_cost")


def baseline_variance(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", days: int = 7) -> DataFrame:
    """Daily cost per surface and channel, its trailing average and the relative change against it."""
    daily = _daily_by(usage, prices, product, ["surface", "channel"])
    # The average and the change are ratios, computed in double precision: a decimal
    # division would keep only six decimals of the average.
    daily = daily.withColumn("_cost", F.col("list_cost").cast("double"))
    with_avg = with_trailing_avg(daily, ["surface", "channel"], "usage_date", "_cost", days, "_avg")
    return with_avg.select(
        "usage_date",
        "surface",
        "channel",
        money12("list_cost").alias("list_cost"),
        F.col("_avg").alias("trailing_avg"),
        relative_change(F.col("_cost"), F.col("_avg")).alias("baseline_variance"),
    )


def _daily_by(usage: DataFrame, prices: DataFrame, product: str, keys: list[str]) -> DataFrame:
    p = _priced(usage, prices, product, "inner")
    labelled = {"surface": label("surface", UNKNOWN), "channel": label("channel", UNKNOWN)}
    cols = [labelled.get(k, F.col(k)).alias(k) for k in keys]
    return p.groupBy("usage_date", *cols).agg(F.sum("list_cost").alias("list_cost"))


# ---------------------------------------------------------------- joins


def price_join_left(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Each product row with the price rows in force at its start; unpriced rows kept once."""
    j = join_effective(for_product(usage, product), prices, how="left")
    return j.select("record_id", "usage_start_time", "currency_code", "unit_price", "price_matched")


def price_join_inner(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Each product row with the price rows in force at its start; unpriced rows dropped."""
    j = join_effective(for_product(usage, product), prices, how="inner")
    return j.select("record_id", "usage_start_time", "currency_code", "unit_price", "price_matched")


def prior_day_lookup(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Daily cost per workspace beside the cost of the previous calendar day (NULL without a row)."""
    daily = _daily_by(usage, prices, product, ["workspace_id"])
    out = with_prior_day(daily, ["workspace_id"], "usage_date", "list_cost", "_prior")
    return out.select(
        "usage_date", "workspace_id", money12("list_cost").alias("list_cost"), money12("_prior").alias("prior_day_cost")
    )


def trailing_baseline(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", days: int = 7) -> DataFrame:
    """Daily cost per workspace beside its trailing average over the previous ``days`` dates."""
    daily = _daily_by(usage, prices, product, ["workspace_id"]).withColumn("_cost", F.col("list_cost").cast("double"))
    out = with_trailing_avg(daily, ["workspace_id"], "usage_date", "_cost", days, "_avg")
    return out.select("usage_date", "workspace_id", money12("list_cost").alias("list_cost"), F.col("_avg").alias("trailing_avg"))


def outer_reconcile(usage: DataFrame, prices: DataFrame, activity: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Hourly priced cost and hourly interactions per workspace and user, side by side.

    A key present on one side only gets 0 for the other side's measure; a NULL user
    never matches, so it yields one row per side.
    """
    p = _priced(usage, prices, product, "inner")
    cost = p.groupBy(hour_utc("usage_start_time").alias("_h"), "workspace_id", "run_as").agg(
        money12(F.coalesce(F.sum("list_cost"), F.lit(0))).alias("list_cost")
    )
    events = activity.groupBy(hour_utc("event_time").alias("_h"), "workspace_id", "initiated_by").agg(
        F.count(F.lit(1)).alias("assistant_events")
    )
    return reconcile(
        cost,
        events,
        [("hour_utc", "_h", "_h"), ("workspace_id", "workspace_id", "workspace_id"), ("user_name", "run_as", "initiated_by")],
        {"list_cost": 0},
        {"assistant_events": 0},
    )


# ---------------------------------------------------------------- aggregations


def grouped_totals(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Record count, quantity and exact cost per day, workspace and SKU (unpriced rows counted)."""
    p = _priced(usage, prices, product, "left")
    return p.groupBy("usage_date", "workspace_id", "sku_name").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def hourly_buckets(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Records and cost per clock hour and workspace; hours without rows have no row."""
    p = _priced(usage, prices, product, "left")
    return p.groupBy(hour_utc("usage_start_time").alias("usage_hour_utc"), "workspace_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def distinct_counts(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Exact distinct users, workspaces and agents per usage date."""
    return for_product(usage, product).groupBy("usage_date").agg(
        F.count_distinct("run_as").alias("distinct_users"),
        F.count_distinct("workspace_id").alias("distinct_workspaces"),
        F.count_distinct("agent_id").alias("distinct_agents"),
    )


def coverage_ratios(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per usage date: records with and without a user, with an agent and with a price, and the ratios."""
    p = _priced(usage, prices, product, "left")
    g = p.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_if(F.col("run_as").isNotNull()).alias("records_with_user"),
        F.count_if(F.col("run_as").isNull()).alias("records_without_user"),
        F.count_if(F.col("agent_id").isNotNull()).alias("records_with_agent"),
        F.count_if(F.col("price_matched")).alias("records_with_price"),
    )
    return g.select(
        "*",
        ratio("records_with_user", "billing_records").alias("user_coverage"),
        ratio("records_with_agent", "billing_records").alias("agent_coverage"),
        ratio("records_with_price", "billing_records").alias("price_coverage"),
    )


def unattributed_cost(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day and workspace: total cost and the cost of rows without a user."""
    p = _priced(usage, prices, product, "left")
    return p.groupBy("usage_date", "workspace_id").agg(
        money12(F.sum("list_cost")).alias("list_cost"),
        money12(sum_where("list_cost", F.col("run_as").isNull())).alias("unattributed_cost"),
    )


def effective_unit_price(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day and SKU: summed quantity and cost, and their ratio (NULL when quantity nets to 0)."""
    p = _priced(usage, prices, product, "inner")
    return p.groupBy("usage_date", "sku_name").agg(
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
        weighted_rate(F.col("list_cost").cast("double"), F.col("usage_quantity").cast("double")).alias(
            "effective_unit_price"
        ),
    )


def rank_pivot(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", n: int = 15) -> DataFrame:
    """Workspace and SKU leaderboards by lifetime cost, side by side, one row per rank."""
    p = _priced(usage, prices, product, "inner")
    long = stack_dimensions(p, {"Workspace": F.col("workspace_id"), "SKU": F.col("sku_name")}, ["list_cost"])
    per = long.groupBy("dimension_type", "dimension_value").agg(F.sum("list_cost").alias("list_cost"))
    ranked = top_n_per_group(per, ["dimension_type"], "list_cost", "dimension_value", n, "driver_rank")
    wide = pivot_by_rank(
        ranked,
        "driver_rank",
        "dimension_type",
        [
            ("top_workspace", "Workspace", "dimension_value"),
            ("top_workspace_cost", "Workspace", "list_cost"),
            ("top_sku", "SKU", "dimension_value"),
            ("top_sku_cost", "SKU", "list_cost"),
        ],
    )
    return wide.select(
        F.col("driver_rank").cast("int").alias("driver_rank"),
        "top_workspace",
        money12("top_workspace_cost").alias("top_workspace_cost"),
        "top_sku",
        money12("top_sku_cost").alias("top_sku_cost"),
    )


# ---------------------------------------------------------------- windows and top-k


def _per_workspace(usage: DataFrame, prices: DataFrame, product: str) -> DataFrame:
    p = _priced(usage, prices, product, "inner")
    return p.groupBy("workspace_id").agg(money12(F.coalesce(F.sum("list_cost"), F.lit(0))).alias("list_cost"))


def share_of_total(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Lifetime cost of each workspace and its share of all cost."""
    return with_group_share(_per_workspace(usage, prices, product), [], "list_cost", "share_of_cost")


def rank_within_group(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Every user's lifetime cost in a workspace with its rank there (cost descending, then name)."""
    p = _priced(usage, prices, product, "inner")
    per = p.groupBy("workspace_id", label("run_as", UNATTRIBUTED).alias("user_name")).agg(
        money12(F.coalesce(F.sum("list_cost"), F.lit(0))).alias("list_cost")
    )
    return per.withColumn("cost_rank", rank_column(["workspace_id"], "list_cost", "user_name").cast("int"))


def top_n_skus(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", n: int = 3) -> DataFrame:
    """The ``n`` costliest SKUs of each workspace over its whole history."""
    p = _priced(usage, prices, product, "inner")
    per = p.groupBy("workspace_id", "sku_name").agg(money12(F.coalesce(F.sum("list_cost"), F.lit(0))).alias("list_cost"))
    ranked = top_n_per_group(per, ["workspace_id"], "list_cost", "sku_name", n, "cost_rank")
    return ranked.select("workspace_id", F.col("cost_rank").cast("int"), "sku_name", "list_cost")


def stacked_dimensions(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Each priced row once per leaderboard dimension; rows without an agent skip the agent one."""
    p = _priced(usage, prices, product, "inner")
    long = stack_dimensions(
        p.select("record_id", "run_as", "workspace_id", "surface", "channel", "agent_id", "sku_name", "list_cost"),
        {
            "User": label("run_as", UNATTRIBUTED),
            "Workspace": F.col("workspace_id"),
            "Surface": label("surface", UNKNOWN),
            "Channel": label("channel", UNKNOWN),
            "Agent or space ID": F.col("agent_id"),
            "SKU": F.col("sku_name"),
        },
        ["record_id", "list_cost"],
        drop_null=("Agent or space ID",),
    )
    return long.select("record_id", "dimension_type", "dimension_value", "list_cost")
