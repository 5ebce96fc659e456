"""Chargeback and planning views over the whole priced history.

"Priced rows" here are the product's billing rows of every date joined to their
matching prices, unmatched rows left out; currencies are added together except in
``monthly_account_cost`` and ``currency_split_daily``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import (
    UNATTRIBUTED,
    UNKNOWN,
    label,
    money12,
    month_start,
    ratio,
    week_start,
)
from costscope.operators.pricing import price_usage
from costscope.operators.ranking import top_n_per_group, with_group_share
from costscope.operators.windows import prior_value, running_total
from costscope.scope import Scope, for_product, scope_usage


def priced_rows(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", how: str = "inner") -> DataFrame:
    """The product's rows of every date, priced; ``how='inner'`` drops unmatched rows."""
    return price_usage(for_product(usage, product), prices, how=how)


def _cost0(c: str = "list_cost"):
    """Sum of cost that is 0, not NULL, when every term is NULL."""
    return money12(F.coalesce(F.sum(c), F.lit(0)))


def monthly_account_cost(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Monthly list cost per account and currency; currencies are never added together."""
    p = priced_rows(usage, prices, product)
    return p.groupBy(month_start("usage_date").alias("usage_month"), "account_id", "currency_code").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
        F.count_distinct("workspace_id").alias("distinct_workspaces"),
    )


def workspace_month_leaderboard(usage: DataFrame, prices: DataFrame, n: int = 10, product: str = "ASSISTANT") -> DataFrame:
    """Top ``n`` workspaces by cost in each month, with their share of the month's cost."""
    p = priced_rows(usage, prices, product)
    per = p.groupBy(month_start("usage_date").alias("usage_month"), "workspace_id").agg(_cost0().alias("list_cost"))
    shared = with_group_share(per, ["usage_month"], "list_cost")
    ranked = top_n_per_group(shared, ["usage_month"], "list_cost", "workspace_id", n, "cost_rank")
    return ranked.select("usage_month", F.col("cost_rank").cast("int"), "workspace_id", "list_cost", "share")


def workspace_cost_concentration(
    usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", tops: tuple[int, ...] = (1, 10, 100)
) -> DataFrame:
    """How concentrated each month's cost is: shares of the top workspaces and a Herfindahl index.

    Per (usage_month, workspace_id) the cost is summed as in
    ``workspace_month_leaderboard``. Per month: ``workspaces`` with priced rows, the
    month's ``list_cost``, ``top<k>_share`` (cost of the k costliest workspaces over
    the month's total) and ``hhi`` (sum of squared workspace shares, 1 when one
    workspace holds everything). Shares are NULL when the total is 0.

    The totals, counts and squared sums are plain aggregates; the top-k sums use a
    rank filter, which Spark runs as a ``WindowGroupLimit`` (each task keeps its
    local top k per month before the shuffle), so no month's workspaces are ranked
    in one task.
    """
    p = priced_rows(usage, prices, product)
    per = p.groupBy(month_start("usage_date").alias("usage_month"), "workspace_id").agg(_cost0().alias("list_cost"))
    cost = F.col("list_cost").cast("double")
    months = per.groupBy("usage_month").agg(
        F.count(F.lit(1)).alias("workspaces"),
        F.sum("list_cost").alias("_total"),
        F.sum(cost * cost).alias("_squares"),
    )
    top = top_n_per_group(per, ["usage_month"], "list_cost", "workspace_id", max(tops), "_rank")
    top_sums = top.groupBy(F.col("usage_month").alias("_t_month")).agg(
        *[F.sum(F.when(F.col("_rank") <= k, F.col("list_cost"))).alias(f"_top{k}") for k in tops]
    )
    joined = months.join(top_sums, months["usage_month"].eqNullSafe(top_sums["_t_month"]), "left")
    total = F.col("_total").cast("double")
    return joined.select(
        "usage_month",
        "workspaces",
        money12(F.col("_total")).alias("list_cost"),
        *[ratio(F.col(f"_top{k}"), F.col("_total")).alias(f"top{k}_share") for k in tops],
        F.try_divide(F.col("_squares"), F.when(total != 0, total * total)).alias("hhi"),
    )


def user_cost_leaderboard(usage: DataFrame, prices: DataFrame, scope: Scope, n: int = 5) -> DataFrame:
    """Top ``n`` users by cost inside each workspace over the scope's window."""
    p = price_usage(scope_usage(usage, scope), prices, how="inner")
    per = p.groupBy("workspace_id", label("run_as", UNATTRIBUTED).alias("user_name")).agg(
        F.count(F.lit(1)).alias("billing_records"),
        _cost0().alias("list_cost"),
    )
    # One row per user of a workspace: the window holds a workspace's users, not its records.
    shared = with_group_share(per, ["workspace_id"], "list_cost", method="window")
    ranked = top_n_per_group(shared, ["workspace_id"], "list_cost", "user_name", n, "cost_rank")
    return ranked.select(
        "workspace_id", F.col("cost_rank").cast("int"), "user_name", "billing_records", "list_cost", "share"
    )


def agent_cost_summary(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Lifetime cost and reach of every agent or space; unpriced rows still count as records."""
    p = priced_rows(usage.where(F.col("agent_id").isNotNull()), prices, product, how="left")
    return p.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_distinct("workspace_id").alias("distinct_workspaces"),
        F.count_distinct("run_as").alias("distinct_users"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
        F.min("usage_start_time").alias("first_usage"),
        F.max("usage_start_time").alias("last_usage"),
    )


def agent_cost_efficiency(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per week, workspace and agent or space: cost per record and per billed user against its workspace.

    Priced rows with an agent only. ``workspace_cost_per_record`` is the summed cost
    over the summed records of all the workspace's agents that week, and
    ``relative_cost_per_record`` the agent's cost per record over it (1 = average).
    The workspace figures are a window over the agent-level aggregate, so a window
    holds one workspace's agents for one week, never its records.
    """
    p = priced_rows(usage.where(F.col("agent_id").isNotNull()), prices, product)
    per = p.groupBy(week_start("usage_date").alias("week_start"), "workspace_id", "agent_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_distinct("run_as").alias("billed_users"),
        _cost0().alias("list_cost"),
    )
    w = Window.partitionBy("week_start", "workspace_id")
    ws_rate = ratio(F.sum("list_cost").over(w), F.sum("billing_records").over(w))
    rate = ratio("list_cost", "billing_records")
    return per.select(
        "week_start",
        "workspace_id",
        "agent_id",
        "billing_records",
        "billed_users",
        "list_cost",
        rate.alias("cost_per_record"),
        ratio("list_cost", "billed_users").alias("cost_per_user"),
        ws_rate.alias("workspace_cost_per_record"),
        F.try_divide(rate, ws_rate).alias("relative_cost_per_record"),
    )


def surface_channel_mix(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Monthly cost share of each (surface, channel); a stored 'Unknown' merges with NULL."""
    p = priced_rows(usage, prices, product)
    per = p.groupBy(
        month_start("usage_date").alias("usage_month"),
        label("surface", UNKNOWN).alias("surface"),
        label("channel", UNKNOWN).alias("channel"),
    ).agg(F.count(F.lit(1)).alias("billing_records"), _cost0().alias("list_cost"))
    # At most (surfaces x channels) rows per month: a small, bounded window.
    return with_group_share(per, ["usage_month"], "list_cost", method="window")


def currency_split_daily(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Daily cost kept apart by currency; a record priced in two currencies counts under both."""
    p = priced_rows(usage, prices, product)
    return p.groupBy("usage_date", "currency_code").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_distinct("record_id").alias("distinct_records"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def cost_rollup_subtotals(usage: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """Cost per (account, workspace, SKU) with workspace, account and grand-total subtotals.

    Levels 1-3 are aggregated from the level-0 aggregate, so the usage is scanned
    and shuffled once. The grand total is a global aggregate, so an empty window
    still yields it (0 records, NULL sums).
    """
    p = price_usage(scope_usage(usage, scope), prices, how="left")
    level0 = p.groupBy("account_id", "workspace_id", "sku_name").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    )
    measures = [
        F.sum("billing_records").alias("billing_records"),
        F.sum("usage_quantity").alias("usage_quantity"),
        F.sum("list_cost").alias("list_cost"),
    ]
    none = F.lit(None).cast("string")
    level1 = level0.groupBy("account_id", "workspace_id").agg(*measures).select(
        F.lit(1).alias("rollup_level"), "account_id", "workspace_id", none.alias("sku_name"), "billing_records",
        "usage_quantity", "list_cost",
    )
    level2 = level0.groupBy("account_id").agg(*measures).select(
        F.lit(2).alias("rollup_level"), "account_id", none.alias("workspace_id"), none.alias("sku_name"),
        "billing_records", "usage_quantity", "list_cost",
    )
    level3 = level0.agg(*measures).select(
        F.lit(3).alias("rollup_level"), none.alias("account_id"), none.alias("workspace_id"), none.alias("sku_name"),
        F.coalesce(F.col("billing_records"), F.lit(0)).alias("billing_records"), "usage_quantity", "list_cost",
    )
    level0 = level0.select(
        F.lit(0).alias("rollup_level"), "account_id", "workspace_id", "sku_name", "billing_records", "usage_quantity",
        "list_cost",
    )
    out = level0.unionByName(level1).unionByName(level2).unionByName(level3)
    return out.select(
        F.col("rollup_level").cast("int"),
        "account_id",
        "workspace_id",
        "sku_name",
        F.col("billing_records").cast("bigint"),
        F.col("usage_quantity").cast("decimal(38,6)"),
        money12("list_cost").alias("list_cost"),
    )


def weekly_workspace_cost_change(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Weekly cost per workspace against the previous calendar week."""
    p = priced_rows(usage, prices, product)
    weekly = p.groupBy(week_start("usage_date").alias("week_start"), "workspace_id").agg(_cost0().alias("list_cost"))
    prior = prior_value(["workspace_id"], "week_start", "list_cost", 7)
    out = weekly.withColumn("prior_week_cost", prior)
    return out.select(
        "week_start",
        "workspace_id",
        "list_cost",
        "prior_week_cost",
        ratio(F.col("list_cost") - F.col("prior_week_cost"), F.col("prior_week_cost")).alias("week_change"),
    )


def month_to_date_cost(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Daily cost and running month-to-date cost per account (currencies added)."""
    p = priced_rows(usage, prices, product)
    daily = p.groupBy("usage_date", "account_id").agg(_cost0().alias("daily_cost"))
    daily = daily.withColumn("_month", month_start("usage_date"))
    mtd = running_total(["account_id", "_month"], "usage_date", "daily_cost")
    return daily.select("usage_date", "account_id", "daily_cost", money12(mtd).alias("mtd_cost"))


def budget_threshold_crossing(
    usage: DataFrame, prices: DataFrame, budget: float = 1000.0, product: str = "ASSISTANT"
) -> DataFrame:
    """For each account and month, the first day its month-to-date cost reached ``budget``."""
    mtd = month_to_date_cost(usage, prices, product).withColumn("usage_month", month_start("usage_date"))
    b = F.lit(budget).cast("decimal(38,12)")
    g = mtd.groupBy("account_id", "usage_month").agg(
        money12(F.max_by("mtd_cost", "usage_date")).alias("month_cost"),
        F.min(F.when(F.col("mtd_cost") >= b, F.col("usage_date"))).alias("crossing_date"),
    )
    return g.withColumn("days_to_cross", F.datediff("crossing_date", "usage_month").cast("int"))


def budget_burn_projection(
    usage: DataFrame, prices: DataFrame, budget: float = 1000.0, product: str = "ASSISTANT"
) -> DataFrame:
    """For each account and month, when a straight-line month-end projection first reached ``budget``.

    On each date with rows the projection is ``mtd_cost / day_of_month x days_in_month``
    (the month-to-date cost of ``month_to_date_cost``). ``projected_crossing_date`` is
    the first date whose projection reached the budget and ``crossing_date`` the first
    whose actual month-to-date cost did; ``warning_days`` is how many days earlier the
    projection warned (NULL unless both happened).
    """
    mtd = month_to_date_cost(usage, prices, product)
    cost = F.col("mtd_cost").cast("double")
    projected = cost / F.dayofmonth("usage_date").cast("double") * F.dayofmonth(F.last_day("usage_date")).cast("double")
    b = F.lit(budget)
    g = mtd.groupBy("account_id", month_start("usage_date").alias("usage_month")).agg(
        money12(F.max_by("mtd_cost", "usage_date")).alias("month_cost"),
        F.max_by(projected, "usage_date").alias("last_projection"),
        F.min(F.when(projected >= b, F.col("usage_date"))).alias("projected_crossing_date"),
        F.min(F.when(cost >= b, F.col("usage_date"))).alias("crossing_date"),
    )
    return g.withColumn(
        "warning_days", F.datediff("crossing_date", "projected_crossing_date").cast("int")
    )


def hourly_cost_profile(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Cost by ISO weekday (1 = Monday) and UTC hour of day per workspace, per active day."""
    p = priced_rows(usage, prices, product)
    g = p.groupBy(
        "workspace_id",
        (F.weekday("usage_start_time") + 1).cast("int").alias("day_of_week"),
        F.hour("usage_start_time").cast("int").alias("hour_of_day"),
    ).agg(_cost0().alias("list_cost"), F.count_distinct("usage_date").alias("active_days"))
    return g.withColumn("avg_cost_per_active_day", ratio("list_cost", "active_days"))



def agent_cost_trend(usage: DataFrame, prices: DataFrame, threshold: float = 1.0, product: str = "ASSISTANT") -> DataFrame:
    """Weekly cost per record of each agent or space against its previous calendar week.

    ``rose`` marks a week whose cost per record is above the previous one by more than
    ``threshold`` times that value's size, so a negative week is judged the right way round.
    Without a row for the previous week there is no change, and the week did not rise.
    """
    p = priced_rows(usage.where(F.col("agent_id").isNotNull()), prices, product)
    weekly = p.groupBy("agent_id", week_start("usage_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("billing_records"), _cost0().alias("list_cost")
    )
    rated = weekly.withColumn("cost_per_record", ratio("list_cost", "billing_records"))
    rated = rated.withColumn("prior_cost_per_record", prior_value(["agent_id"], "week_start", "cost_per_record", 7))
    prior = F.col("prior_cost_per_record")
    increase = F.col("cost_per_record") - prior
    return rated.withColumns({
        "change": ratio(increase, prior),
        "rose": F.coalesce(increase > F.lit(threshold) * F.abs(prior), F.lit(False)),
    })


COST_LINE = ["account_id", "workspace_id", "cloud", "sku_name", "usage_unit", "currency_code"]


def cost_change_drivers(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Why each workspace's cost of a SKU changed from one calendar month to the next.

    Where both months have a quantity above 0, the change is split into more usage at the old
    rate (``quantity_effect``) and another rate for the new usage (``price_effect``). Else it is
    all ``start_stop_effect``. The three add up to the change before they are rounded to six
    decimals. The first month with costs has nothing before it and gets no rows.

    Each month's totals are also dealt to the next month as its prior ones, so one more
    aggregation puts both months side by side, also when only one of them has usage.
    """
    costs = priced_rows(usage, prices, product).where(F.col("list_cost").isNotNull())
    monthly = costs.groupBy(*COST_LINE, month_start("usage_date").alias("month")).agg(
        F.sum("usage_quantity").alias("quantity"), F.sum("list_cost").alias("cost")
    )
    months = monthly.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    none = F.lit(0).cast("decimal(38,12)")

    def side(month: Column, **values: Column) -> Column:
        return F.struct(month.alias("usage_month"), *[money12(values.get(c, none)).alias(c) for c in ("q", "c", "q0", "c0")])

    quantity, cost = F.col("quantity"), F.col("cost")
    sides = F.array(side(F.col("month"), q=quantity, c=cost), side(F.add_months("month", 1), q0=quantity, c0=cost))
    both = (
        monthly.select(*COST_LINE, F.inline(sides))
        .where((F.col("usage_month") > months["first"]) & (F.col("usage_month") <= months["last"]))
        .groupBy("usage_month", *COST_LINE)
        .agg(*[F.sum(c).alias(c) for c in ("q", "c", "q0", "c0")])
    )
    goes_on = (F.col("q") > 0) & (F.col("q0") > 0)
    q, c, q0, c0 = (F.col(name).cast("double") for name in ("q", "c", "q0", "c0"))
    rate = F.try_divide(c0, q0)
    effect = lambda held, value: F.round(F.when(held, value).otherwise(F.lit(0.0)), 6)
    return both.select(
        "usage_month",
        *COST_LINE,
        money12("c0").alias("prior_cost"),
        money12("c").alias("list_cost"),
        effect(goes_on, (q - q0) * rate).alias("quantity_effect"),
        effect(goes_on, c - q * rate).alias("price_effect"),
        effect(~goes_on, (F.col("c") - F.col("c0")).cast("double")).alias("start_stop_effect"),
    )
