"""Who uses the assistant, and how cost relates to activity.

Identities are compared as stored (case and white space matter) unless a plan says
it normalises them. Joins between cost and activity use plain equality, so a NULL
user never matches anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import (
    UNATTRIBUTED,
    UNKNOWN,
    hour_utc,
    money12,
    month_start,
    normalize_identity,
    ratio,
    round6,
    strip_space,
    week_start,
)
from costscope.operators.pricing import price_usage
from costscope.operators.reconcile import reconcile
from costscope.plans.reports import activity_by_hour, surface_cost_by_hour
from costscope.scope import Scope, for_product, scope_activity, scope_usage


def _billed_users(usage: DataFrame, product: str) -> DataFrame:
    return for_product(usage, product).where(F.col("run_as").isNotNull())


def user_first_last_usage(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Adoption profile of each billed user: first and last date, active days, workspaces, cost."""
    p = price_usage(_billed_users(usage, product), prices, how="left")
    return p.groupBy(F.col("run_as").alias("user_name")).agg(
        F.min("usage_date").alias("first_usage_date"),
        F.max("usage_date").alias("last_usage_date"),
        F.count_distinct("usage_date").alias("active_days"),
        F.count_distinct("workspace_id").alias("distinct_workspaces"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def new_vs_returning_users(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day, billed users split into first-time and returning users."""
    days = _billed_users(usage, product).select("run_as", "usage_date").distinct()
    first = F.min("usage_date").over(Window.partitionBy("run_as"))
    flagged = days.withColumn("_first", first)
    g = flagged.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("usage_date") == F.col("_first")).alias("new_users"),
    )
    return g.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def monthly_user_cohorts(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Monthly retention of billed users, grouped by the month of their first usage."""
    months = _billed_users(usage, product).select("run_as", month_start("usage_date").alias("activity_month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("run_as")))
    g = cohorts.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    g = g.withColumn("cohort_users", size)
    return g.select(
        "cohort_month",
        "activity_month",
        "cohort_users",
        "active_users",
        ratio("active_users", "cohort_users").alias("retention"),
    )


def agent_weekly_adoption(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Weekly agents in use per workspace, and how many were used there for the first time."""
    rows = for_product(usage, product).where(F.col("agent_id").isNotNull())
    per_agent = rows.groupBy(week_start("usage_date").alias("week_start"), "workspace_id", "agent_id").agg(
        F.count(F.lit(1)).alias("_records")
    )
    first = F.min("week_start").over(Window.partitionBy("workspace_id", "agent_id"))
    flagged = per_agent.withColumn("_first", first)
    return flagged.groupBy("week_start", "workspace_id").agg(
        F.count(F.lit(1)).alias("active_agents"),
        F.count_if(F.col("week_start") == F.col("_first")).alias("new_agents"),
        F.sum("_records").alias("billing_records"),
    )


def client_family(user_agent: str = "user_agent"):
    """Client family: the user agent before its first '/', trimmed and lower-cased.

    'Unknown' when the user agent is NULL or empty after trimming.
    """
    ua = F.col(user_agent)
    family = F.lower(strip_space(F.substring_index(ua, "/", 1)))
    return F.when(ua.isNull() | (strip_space(ua) == F.lit("")), F.lit(UNKNOWN)).otherwise(family)


def client_family_mix(activity: DataFrame) -> DataFrame:
    """Daily interactions and users per client family."""
    return activity.groupBy("event_date", client_family().alias("client_family")).agg(
        F.count(F.lit(1)).alias("assistant_events"),
        F.count_distinct("initiated_by").alias("distinct_users"),
    )


def daily_user_cost_per_event(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, product: str = "ASSISTANT"
) -> DataFrame:
    """Daily priced cost beside interaction count per workspace and user, with cost per interaction."""
    p = price_usage(for_product(usage, product), prices, how="inner")
    cost = p.groupBy("usage_date", "workspace_id", "run_as").agg(
        money12(F.coalesce(F.sum("list_cost"), F.lit(0))).alias("list_cost")
    )
    events = activity.groupBy("event_date", "workspace_id", "initiated_by").agg(
        F.count(F.lit(1)).alias("assistant_events")
    )
    both = reconcile(
        cost,
        events,
        [("activity_date", "usage_date", "event_date"), ("workspace_id", "workspace_id", "workspace_id"),
         ("user_name", "run_as", "initiated_by")],
        {"list_cost": 0},
        {"assistant_events": 0},
    )
    return both.select(
        "activity_date",
        "workspace_id",
        "user_name",
        money12("list_cost").alias("list_cost"),
        F.col("assistant_events").cast("bigint"),
        ratio("list_cost", "assistant_events").alias("cost_per_event"),
    )


def active_users_without_cost(usage: DataFrame, activity: DataFrame, scope: Scope) -> DataFrame:
    """Users active in a workspace during the window with no billed usage there."""
    events = scope_activity(activity, scope).where(F.col("initiated_by").isNotNull())
    per_user = events.groupBy("workspace_id", F.col("initiated_by").alias("user_name")).agg(
        F.count(F.lit(1)).alias("assistant_events"),
        F.max("event_time").alias("last_event_time"),
    )
    billed = (
        scope_usage(usage, scope)
        .where(F.col("run_as").isNotNull())
        .select("workspace_id", F.col("run_as").alias("user_name"))
        .distinct()
    )
    return per_user.join(billed, ["workspace_id", "user_name"], "left_anti")


def billed_users_without_activity(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, scope: Scope
) -> DataFrame:
    """Users billed in a workspace during the window who logged no interaction there."""
    p = price_usage(scope_usage(usage, scope).where(F.col("run_as").isNotNull()), prices, how="left")
    per_user = p.groupBy("workspace_id", F.col("run_as").alias("user_name")).agg(
        F.count(F.lit(1)).alias("billing_records"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )
    active = (
        scope_activity(activity, scope)
        .where(F.col("initiated_by").isNotNull())
        .select("workspace_id", F.col("initiated_by").alias("user_name"))
        .distinct()
    )
    return per_user.join(active, ["workspace_id", "user_name"], "left_anti")


def cost_activity_normalized_users(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    code_surface: str = "CODE",
) -> DataFrame:
    """Hourly cost beside activity per workspace and user, users matched by a normalised key.

    The key is the name with outer Unicode white space removed and lower-cased, so
    variants of one identity merge; NULL stays NULL and never matches.
    """
    cost = surface_cost_by_hour(usage, prices, scope, code_surface, user_col=normalize_identity)
    events = activity_by_hour(activity, scope, user_col=normalize_identity)
    both = reconcile(
        cost,
        events,
        [("activity_hour_utc", "activity_hour_utc", "activity_hour_utc"),
         ("workspace_id", "workspace_id", "workspace_id"),
         ("user_key", "user_name", "user_name")],
        {"billing_records": 0, "usage_quantity": 0, "list_cost": 0},
        {"assistant_events": 0},
    )
    return both.select(
        "activity_hour_utc",
        "workspace_id",
        "user_key",
        F.col("billing_records").cast("bigint"),
        round6("usage_quantity").alias("usage_quantity"),
        round6("list_cost").alias("list_cost"),
        F.col("assistant_events").cast("bigint"),
    )


def unattributed_cost_allocation(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, scope: Scope
) -> DataFrame:
    """Spread cost without a user over the users active in the same workspace and hour.

    Each pool (priced cost of user-less rows per hour and workspace) is split in
    proportion to the users' interaction counts; a pool with no activity stays with
    'Unattributed'.
    """
    p = price_usage(scope_usage(usage, scope).where(F.col("run_as").isNull()), prices, how="inner")
    pools = p.groupBy(hour_utc("usage_start_time").alias("hour_utc"), "workspace_id").agg(
        F.sum("list_cost").alias("pool")
    )
    ev = scope_activity(activity, scope).where(F.col("initiated_by").isNotNull())
    per_user = ev.groupBy(hour_utc("event_time").alias("hour_utc"), "workspace_id", "initiated_by").agg(
        F.count(F.lit(1)).alias("user_events")
    )
    per_user = per_user.withColumn("_hour_events", F.sum("user_events").over(Window.partitionBy("hour_utc", "workspace_id")))
    j = pools.join(per_user, ["hour_utc", "workspace_id"], "left")
    pool = F.col("pool").cast("double")
    share = F.col("user_events").cast("double") / F.col("_hour_events").cast("double")
    return j.select(
        "hour_utc",
        "workspace_id",
        F.coalesce(F.col("initiated_by"), F.lit(UNATTRIBUTED)).alias("user_name"),
        F.coalesce(F.col("user_events"), F.lit(0)).cast("bigint").alias("user_events"),
        F.when(F.col("initiated_by").isNull(), pool).otherwise(pool * share).alias("allocated_cost"),
    )


def session_cost_attribution(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, scope: Scope, gap_minutes: int = 30
) -> DataFrame:
    """Priced cost of each user attributed to their assistant sessions.

    No field links a billing record to an interaction, so the rule is explicit:

    * a session is a run of one user's interactions in one workspace in which no two
      consecutive interactions are ``gap_minutes`` or more apart (re-delivered events
      count once);
    * the user's priced cost in a workspace and clock hour is split over the sessions
      that have interactions in that hour, in proportion to those interactions;
    * cost of the user in hours without any of their interactions is kept on one row
      per workspace and user with no session (``session_start`` NULL), so the rows
      add up to the user's whole priced cost. Cost without a user is split by
      ``unattributed_cost_allocation`` instead.

    Events are first reduced to one row per workspace, user and minute (count, first
    and last time). Sessions are cut over those rows: gaps inside a minute are under
    a minute, and the gap between two minutes is the first time of the later minus the
    last time of the earlier, so boundaries are exact for gaps of a minute or more
    while a very active user adds at most one row per minute to the ordered window.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    ev = scope_activity(activity, scope).where(F.col("initiated_by").isNotNull())
    minutes = ev.groupBy(
        "workspace_id",
        F.col("initiated_by").alias("user_name"),
        F.date_trunc("minute", "event_time").alias("_minute"),
    ).agg(
        F.count_distinct("event_id").alias("_n"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    by_user = Window.partitionBy("workspace_id", "user_name").orderBy("_minute")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(by_user))
    starts = minutes.withColumn(
        "_new", F.when(gap.isNull() | (gap >= F.lit(gap_minutes * 60_000_000)), 1).otherwise(0)
    )
    seq = starts.withColumn(
        "_seq", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_hour = seq.groupBy("workspace_id", "user_name", "_seq", hour_utc("_minute").alias("hour_utc")).agg(
        F.sum("_n").alias("_hour_events"),
        F.min("_first").alias("_hour_first"),
        F.max("_last").alias("_hour_last"),
    )
    session = Window.partitionBy("workspace_id", "user_name", "_seq")
    sessions = per_hour.select(
        "workspace_id",
        "user_name",
        "hour_utc",
        "_hour_events",
        F.min("_hour_first").over(session).alias("session_start"),
        F.max("_hour_last").over(session).alias("session_end"),
        F.sum("_hour_events").over(session).alias("session_events"),
    )
    keys = ["hour_utc", "workspace_id", "user_name"]
    # The hour's total over all sessions is taken before the join, so the join reuses
    # this window's partitioning instead of shuffling its output again.
    sessions = sessions.withColumn("_in_hour", F.sum("_hour_events").over(Window.partitionBy(*keys)))

    priced = price_usage(scope_usage(usage, scope).where(F.col("run_as").isNotNull()), prices, how="inner")
    cost = priced.groupBy(hour_utc("usage_start_time").alias("hour_utc"), "workspace_id", F.col("run_as").alias("user_name")).agg(
        F.sum("list_cost").alias("_cost")
    )

    j = cost.join(sessions, keys, "full_outer")
    share = F.when(F.col("_hour_events").isNull(), F.lit(1.0)).otherwise(
        F.col("_hour_events").cast("double") / F.col("_in_hour").cast("double")
    )
    shared = j.withColumn("_attributed", F.col("_cost").cast("double") * share)
    out = shared.groupBy("workspace_id", "user_name", "session_start", "session_end").agg(
        F.coalesce(F.max("session_events"), F.lit(0)).cast("bigint").alias("session_events"),
        F.count("_cost").cast("bigint").alias("billed_hours"),
        F.coalesce(F.sum("_attributed"), F.lit(0.0)).alias("attributed_cost"),
    )
    return out.select(
        "workspace_id",
        "user_name",
        "session_start",
        "session_end",
        "session_events",
        "billed_hours",
        round6("attributed_cost").alias("attributed_cost"),
    )


__all__ = [
    "active_users_without_cost",
    "agent_weekly_adoption",
    "billed_users_without_activity",
    "client_family",
    "client_family_mix",
    "cost_activity_normalized_users",
    "daily_user_cost_per_event",
    "monthly_user_cohorts",
    "new_vs_returning_users",
    "session_cost_attribution",
    "unattributed_cost_allocation",
    "user_first_last_usage",
]
