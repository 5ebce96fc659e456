"""Runnable jobs: each reads the tables of one data folder and returns its result.

A data folder holds ``billing_usage.parquet``, ``list_prices.parquet`` and
``assistant_events.parquet``. Every job takes ``(spark, data_dir)`` first, then its
own parameters with defaults. When ``as_of`` is omitted a job reports as of the
latest ``usage_date`` in the billing table (one small aggregate), so a rerun over
the same data gives the same window.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.plans import adoption, approximate, audits, blocks, chargeback, forecasting, late_data, reports, sharing, statements, tables
from costscope.scope import Scope
from costscope.session import ensure_utc, fresh_dir, table_path
from costscope.streaming import jobs as streams
from costscope.sources.readers import (
    flatten_prices,
    flatten_usage,
    read_activity,
    read_prices,
    read_usage,
    select_activity,
)


def usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_usage(read_usage(spark, table_path(data_dir, "billing_usage")))


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_prices(read_prices(spark, table_path(data_dir, "list_prices")))


def activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_activity(read_activity(spark, table_path(data_dir, "assistant_events")))


def latest_usage_date(usage: DataFrame) -> dt.date:
    """The latest ``usage_date`` of a usage table (UTC today when it is empty)."""
    value = usage.agg(F.max("usage_date")).first()[0]
    return value if value is not None else dt.datetime.now(dt.timezone.utc).date()


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_scope(
    usage: DataFrame,
    as_of=None,
    days: int = 30,
    product: str = "ASSISTANT",
    workspace_id: str | None = None,
) -> Scope:
    as_of = _as_date(as_of)
    if as_of is None:
        as_of = latest_usage_date(usage)
    return Scope(as_of=as_of, days=days, product=product, workspace_id=workspace_id)


def _setup(spark: SparkSession, data_dir: str, with_activity: bool = False):
    ensure_utc(spark)
    usage = usage_table(spark, data_dir)
    prices = price_table(spark, data_dir)
    activity = activity_table(spark, data_dir) if with_activity else None
    return usage, prices, activity


def billing_records(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Every in-scope billing record with its list price and rounded cost, newest first."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.billing_records(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id))


def hourly_detail(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Hourly totals over eighteen attribution, SKU and price-status keys."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.hourly_detail(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id))


def top_cost_drivers(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, n=15):
    """Six cost leaderboards aligned by rank."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.top_cost_drivers(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id), n)


def daily_trend(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, baseline_days=7):
    """Daily cost per surface and channel against the prior day and a trailing average."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.daily_trend(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id), baseline_days)


def cost_spike_flags(
    spark,
    data_dir,
    as_of=None,
    days=30,
    product="ASSISTANT",
    workspace_id=None,
    baseline_days=7,
    threshold=1.0,
    min_cost=0.0,
):
    """Days on which a surface and channel's cost jumped above its trailing average."""
    usage, prices, _ = _setup(spark, data_dir)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return reports.cost_spike_flags(usage, prices, scope, baseline_days, threshold, min_cost)


def metadata_coverage(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """User, agent and price coverage per day, workspace, surface and channel."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.metadata_coverage(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id))


def hourly_activity(spark, data_dir, as_of=None, days=30, workspace_id=None):
    """Assistant interaction counts per hour, workspace, user and client.

    ``as_of`` left out means the latest ``event_date``; billing records are not read.
    """
    ensure_utc(spark)
    activity = activity_table(spark, data_dir)
    dated = activity.select(F.col("event_date").alias("usage_date"))
    return reports.hourly_activity(activity, resolve_scope(dated, as_of, days, "ASSISTANT", workspace_id))


def cost_activity_context(
    spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, code_surface="CODE"
):
    """One surface's cost beside activity per user, workspace and hour."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return reports.cost_activity_context(usage, prices, activity, scope, code_surface)


def sku_daily_billing(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Daily SKU totals with billed users and effective unit price."""
    usage, prices, _ = _setup(spark, data_dir)
    return reports.sku_daily_billing(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id))


# ---------------------------------------------------------------- whole-history views


def monthly_account_cost(spark, data_dir, product="ASSISTANT"):
    """Monthly list cost per account and currency over the whole history."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.monthly_account_cost(usage, prices, product)


def agent_cost_trend(spark, data_dir, threshold=1.0, product="ASSISTANT"):
    """Week-over-week change in cost per record of each agent, with marked rises."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.agent_cost_trend(usage, prices, threshold, product)


def cost_change_drivers(spark, data_dir, product="ASSISTANT"):
    """Month-over-month cost change per workspace and SKU, split into usage, price and start or stop."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.cost_change_drivers(usage, prices, product)


def workspace_month_leaderboard(spark, data_dir, n=10, product="ASSISTANT"):
    """Top workspaces by cost in each month with their share of the month."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.workspace_month_leaderboard(usage, prices, n, product)


def workspace_cost_concentration(spark, data_dir, product="ASSISTANT"):
    """Monthly cost shares of the top 1, 10 and 100 workspaces and a Herfindahl index."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.workspace_cost_concentration(usage, prices, product)


def user_cost_leaderboard(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, n=5):
    """Top users by cost inside each workspace over the rolling window."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.user_cost_leaderboard(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id), n)


def agent_cost_summary(spark, data_dir, product="ASSISTANT"):
    """Lifetime cost and reach of every agent or space."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.agent_cost_summary(usage, prices, product)


def agent_cost_efficiency(spark, data_dir, product="ASSISTANT"):
    """Weekly cost per record and per user of each agent against its workspace's agents."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.agent_cost_efficiency(usage, prices, product)


def surface_channel_mix(spark, data_dir, product="ASSISTANT"):
    """Monthly cost share of each surface and channel."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.surface_channel_mix(usage, prices, product)


def currency_split_daily(spark, data_dir, product="ASSISTANT"):
    """Daily list cost kept apart by currency."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.currency_split_daily(usage, prices, product)


def cost_rollup_subtotals(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Account, workspace and SKU cost with subtotals and a grand total over the window."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.cost_rollup_subtotals(usage, prices, resolve_scope(usage, as_of, days, product, workspace_id))


def weekly_workspace_cost_change(spark, data_dir, product="ASSISTANT"):
    """Weekly cost per workspace against the previous calendar week."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.weekly_workspace_cost_change(usage, prices, product)


def month_to_date_cost(spark, data_dir, product="ASSISTANT"):
    """Daily and month-to-date cost per account."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.month_to_date_cost(usage, prices, product)


def budget_threshold_crossing(spark, data_dir, budget=1000.0, product="ASSISTANT"):
    """First day each account's month-to-date cost reached the budget."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.budget_threshold_crossing(usage, prices, budget, product)


def budget_burn_projection(spark, data_dir, budget=1000.0, product="ASSISTANT"):
    """First day each account's projected month-end cost reached the budget, beside the actual crossing."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.budget_burn_projection(usage, prices, budget, product)


def hourly_cost_profile(spark, data_dir, product="ASSISTANT"):
    """Cost by weekday and hour of day per workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return chargeback.hourly_cost_profile(usage, prices, product)


# ---------------------------------------------------------------- users and activity


def user_first_last_usage(spark, data_dir, product="ASSISTANT"):
    """Adoption profile of each billed user."""
    usage, prices, _ = _setup(spark, data_dir)
    return adoption.user_first_last_usage(usage, prices, product)


def new_vs_returning_users(spark, data_dir, product="ASSISTANT"):
    """Daily first-time and returning billed users."""
    usage, _, _ = _setup(spark, data_dir)
    return adoption.new_vs_returning_users(usage, product)


def monthly_user_cohorts(spark, data_dir, product="ASSISTANT"):
    """Monthly retention by first-usage cohort."""
    usage, _, _ = _setup(spark, data_dir)
    return adoption.monthly_user_cohorts(usage, product)


def agent_weekly_adoption(spark, data_dir, product="ASSISTANT"):
    """Weekly agents in use and first-time agents per workspace."""
    usage, _, _ = _setup(spark, data_dir)
    return adoption.agent_weekly_adoption(usage, product)


def client_family_mix(spark, data_dir):
    """Daily interactions and users per client family."""
    _, _, activity = _setup(spark, data_dir, with_activity=True)
    return adoption.client_family_mix(activity)


def daily_user_cost_per_event(spark, data_dir, product="ASSISTANT"):
    """Daily cost beside interactions per workspace and user."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    return adoption.daily_user_cost_per_event(usage, prices, activity, product)


def active_users_without_cost(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Active users with no billed usage in the workspace during the window."""
    usage, _, activity = _setup(spark, data_dir, with_activity=True)
    return adoption.active_users_without_cost(usage, activity, resolve_scope(usage, as_of, days, product, workspace_id))


def billed_users_without_activity(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Billed users with no logged interaction in the workspace during the window."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return adoption.billed_users_without_activity(usage, prices, activity, scope)


def cost_activity_normalized_users(
    spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, code_surface="CODE"
):
    """Hourly cost beside activity, users matched regardless of case and outer white space."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return adoption.cost_activity_normalized_users(usage, prices, activity, scope, code_surface)


def unattributed_cost_allocation(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None):
    """Cost without a user spread over the users active in the same hour and workspace."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return adoption.unattributed_cost_allocation(usage, prices, activity, scope)



def session_cost_attribution(
    spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, gap_minutes=30
):
    """Each user's priced cost attributed to their assistant sessions (gap-based)."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return adoption.session_cost_attribution(usage, prices, activity, scope, gap_minutes)

def user_usage_clusters(spark, data_dir, k=4, seed=7, product="ASSISTANT"):
    """Usage personas of billed users (k-means on their cost mix)."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    return forecasting.user_usage_clusters(usage, prices, activity, k, seed, product)


# ---------------------------------------------------------------- audits


def duplicate_delivery_audit(spark, data_dir):
    """Billing records delivered more than once and whether the copies agree."""
    ensure_utc(spark)
    return audits.duplicate_delivery_audit(read_usage(spark, table_path(data_dir, "billing_usage")))


def price_interval_audit(spark, data_dir):
    """Overlapping price intervals of one key."""
    _, prices, _ = _setup(spark, data_dir)
    return audits.price_interval_audit(prices)


def unpriced_usage_audit(spark, data_dir, product="ASSISTANT"):
    """Usage no list price covers, per price key."""
    usage, prices, _ = _setup(spark, data_dir)
    return audits.unpriced_usage_audit(usage, prices, product)


def record_type_netting(spark, data_dir, product="ASSISTANT"):
    """Originals, retractions and restatements beside the net quantity."""
    usage, _, _ = _setup(spark, data_dir)
    return audits.record_type_netting(usage, product)


def retraction_pairing_audit(spark, data_dir, product="ASSISTANT"):
    """Retractions paired with the originals they negate, per day, workspace and SKU."""
    usage, _, _ = _setup(spark, data_dir)
    return audits.retraction_pairing_audit(usage, product)


def unit_price_drift_audit(spark, data_dir, product="ASSISTANT"):
    """Days on which a price key billed at more than one rate or currency."""
    usage, prices, _ = _setup(spark, data_dir)
    return audits.unit_price_drift_audit(usage, prices, product)


def delivery_volume_check(spark, data_dir):
    """Missing, partial or doubled daily deliveries of billing records and events per account."""
    usage, _, activity = _setup(spark, data_dir, with_activity=True)
    return audits.delivery_volume_check(usage, activity)


def reported_cost_bridge(spark, data_dir, currency="USD", product="ASSISTANT"):
    """How far repeats, overlapping prices and mixed currencies overstate each account's monthly cost."""
    usage, _, _ = _setup(spark, data_dir)
    return audits.reported_cost_bridge(usage, read_prices(spark, table_path(data_dir, "list_prices")), currency, product)


def price_gap_audit(spark, data_dir):
    """Uncovered periods inside each key's price history."""
    _, prices, _ = _setup(spark, data_dir)
    return audits.price_gap_audit(prices)


def latest_price_change(prices: DataFrame) -> dt.datetime:
    """The start of the most recent price row (one small aggregate)."""
    return prices.agg(F.max("price_start_time")).first()[0]


def price_point_in_time(spark, data_dir, at=None):
    """Price rows in force at an instant (default: the latest price change)."""
    _, prices, _ = _setup(spark, data_dir)
    return audits.price_point_in_time(prices, at if at is not None else latest_price_change(prices))


def price_interval_coalesce(spark, data_dir):
    """The price history with touching or overlapping equal prices merged."""
    _, prices, _ = _setup(spark, data_dir)
    return audits.price_interval_coalesce(prices)


def price_change_impact(spark, data_dir, product="ASSISTANT"):
    """Usage around each price change and the cost effect of the new price."""
    usage, prices, _ = _setup(spark, data_dir)
    return audits.price_change_impact(usage, prices, product)


# ---------------------------------------------------------------- late data


def _cutoff(usage: DataFrame, cutoff) -> dt.date:
    cutoff = _as_date(cutoff)
    return cutoff if cutoff is not None else latest_usage_date(usage)


def cost_as_of_ingestion(spark, data_dir, cutoff=None, product="ASSISTANT"):
    """Daily workspace cost as known on an ingestion date (default: the latest usage date)."""
    usage, prices, _ = _setup(spark, data_dir)
    return late_data.cost_as_of_ingestion(usage, prices, _cutoff(usage, cutoff), product)


def late_arrival_restatement(spark, data_dir, cutoff=None, product="ASSISTANT"):
    """Cost and records per usage date that arrived after a cutoff (default: the latest usage date)."""
    usage, prices, _ = _setup(spark, data_dir)
    return late_data.late_arrival_restatement(usage, prices, _cutoff(usage, cutoff), product)


def ingestion_lag_profile(spark, data_dir):
    """Distribution of ingestion delay per usage date."""
    usage, _, _ = _setup(spark, data_dir)
    return late_data.ingestion_lag_profile(usage)


# ---------------------------------------------------------------- trends and estimates


def cost_anomaly_scores(spark, data_dir, history_days=28, threshold=3.5, product="ASSISTANT"):
    """Robust anomaly scores of daily workspace cost."""
    usage, prices, _ = _setup(spark, data_dir)
    return forecasting.cost_anomaly_scores(usage, prices, history_days, threshold, product)


def cost_forecast_linear(spark, data_dir, as_of=None, fit_days=28, horizon=7, product="ASSISTANT"):
    """Seven-day linear cost forecast per workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    as_of = _as_date(as_of) or latest_usage_date(usage)
    return forecasting.cost_forecast_linear(usage, prices, as_of, fit_days, horizon, product)


def forecast_backtest(spark, data_dir, fit_days=28, horizon=7, product="ASSISTANT"):
    """How far the linear cost forecast missed in the past, per workspace and days ahead."""
    usage, prices, _ = _setup(spark, data_dir)
    return forecasting.forecast_backtest(usage, prices, fit_days, horizon, product)


def monthly_statement_close(spark, data_dir, target=None, as_of=None, product="ASSISTANT", close_day=5):
    """Monthly cost statements; those closed by ``as_of``, by default the latest ingestion date, are kept in ``target``."""
    ensure_utc(spark)
    usage = usage_table(spark, data_dir)
    prices = flatten_prices(read_prices(spark, table_path(data_dir, "list_prices")).distinct())
    as_of = _as_date(as_of) or usage.agg(F.max("ingestion_date")).first()[0] or dt.date.today()
    return statements.monthly_statement_close(usage, prices, target or fresh_dir(spark, "statements"), as_of, product, close_day)


def approx_daily_distinct_users(spark, data_dir, product="ASSISTANT"):
    """Approximate daily distinct billed users per workspace."""
    usage, _, _ = _setup(spark, data_dir)
    return approximate.approx_daily_distinct_users(usage, product)


def approx_cost_quantiles(spark, data_dir, product="ASSISTANT"):
    """Approximate per-record cost quantiles per workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return approximate.approx_cost_quantiles(usage, prices, product)


def approx_top_users(spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, threshold=0.01):
    """Heavy-hitter users by cost over the window."""
    usage, prices, _ = _setup(spark, data_dir)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return approximate.approx_top_users(usage, prices, scope, threshold)


def sampled_monthly_cost(spark, data_dir, fraction=0.01, seed=42, product="ASSISTANT"):
    """Monthly account cost estimated from a seeded sample of billing rows."""
    ensure_utc(spark)
    raw = read_usage(spark, table_path(data_dir, "billing_usage"))
    sample = flatten_usage(approximate.sampled_rows(raw, fraction, seed))
    return approximate.sampled_monthly_cost(sample, price_table(spark, data_dir), fraction, product)


# ---------------------------------------------------------------- tables


def usage_flat_load(spark, data_dir, target=None):
    """Load billing records into a flat table partitioned by usage date."""
    ensure_utc(spark)
    raw = spark.read.parquet(table_path(data_dir, "billing_usage"))
    return tables.usage_flat_load(raw, target or fresh_dir(spark, "usage_flat"))


def price_flat_load(spark, data_dir, target=None):
    """Load the price history into a flat price table."""
    ensure_utc(spark)
    raw = spark.read.parquet(table_path(data_dir, "list_prices"))
    return tables.price_flat_load(raw, target or fresh_dir(spark, "price_flat"))


def activity_load(spark, data_dir, target=None):
    """Load the event log into a table partitioned by event date."""
    ensure_utc(spark)
    raw = spark.read.parquet(table_path(data_dir, "assistant_events"))
    return tables.activity_load(raw, target or fresh_dir(spark, "activity"))


def priced_usage_table(spark, data_dir, target=None, product="ASSISTANT"):
    """Write the shared priced-usage table."""
    usage, prices, _ = _setup(spark, data_dir)
    return tables.priced_usage_table(usage, prices, target or fresh_dir(spark, "priced_usage"), product)


def refresh_priced_usage(spark, data_dir, target, product="ASSISTANT"):
    """Bring the priced-usage table in ``target`` up to date with the price list in ``data_dir``."""
    usage, prices, _ = _setup(spark, data_dir)
    return tables.refresh_prices(usage, prices, target, product)


def shareable_usage_export(spark, data_dir, target=None, secret=None, product="ASSISTANT"):
    """Write priced usage and activity with a keyed hash for each person.

    Pass the same ``secret`` each time to get the same keys; without one, this run's keys are its own.
    """
    usage, prices, _ = _setup(spark, data_dir)
    target, secret = target or fresh_dir(spark, "shareable"), secret or secrets.token_hex(32)
    return sharing.shareable_usage_export(usage, prices, activity_table(spark, data_dir), target, secret, product)


def priced_usage_incremental(spark, data_dir, target=None, product="ASSISTANT", max_dates=None):
    """Bring the priced-usage table up to date by ingestion date."""
    usage, prices, _ = _setup(spark, data_dir)
    return tables.priced_usage_incremental(usage, prices, target or fresh_dir(spark, "priced_incremental"), product, max_dates)


def usage_record_upsert(spark, data_dir, target=None):
    """Merge billing records into a table holding each record id once."""
    ensure_utc(spark)
    raw = read_usage(spark, table_path(data_dir, "billing_usage"))
    return tables.usage_record_upsert(raw, target or fresh_dir(spark, "usage_upsert"))


def usage_validation_quarantine(spark, data_dir, target=None):
    """Validate billing rows; write clean and quarantined rows; report the failed checks."""
    ensure_utc(spark)
    raw = read_usage(spark, table_path(data_dir, "billing_usage"))
    base = target or fresh_dir(spark, "usage_validation")
    return tables.usage_validation_quarantine(raw, f"{base}/clean", f"{base}/quarantine")


def daily_cost_late_refresh(spark, data_dir, target=None, product="ASSISTANT", max_dates=None):
    """Maintain daily cost, rewriting only the usage dates touched by new ingestion dates."""
    usage, prices, _ = _setup(spark, data_dir)
    return tables.daily_cost_late_refresh(usage, prices, target or fresh_dir(spark, "daily_cost"), product, max_dates)


def dashboard_refresh(
    spark,
    data_dir,
    target=None,
    as_of=None,
    days=30,
    product="ASSISTANT",
    workspace_id=None,
    n=15,
    baseline_days=7,
    code_surface="CODE",
):
    """Refresh the eight reports of one scope into their own tables."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return tables.dashboard_refresh(
        usage, prices, activity, scope, target or fresh_dir(spark, "dashboard"), n, baseline_days, code_surface
    )


def report_invariant_check(
    spark, data_dir, as_of=None, days=30, product="ASSISTANT", workspace_id=None, baseline_days=7, code_surface="CODE"
):
    """Cross-report totals that must agree; evaluating it fails when one does not."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    scope = resolve_scope(usage, as_of, days, product, workspace_id)
    return tables.report_invariant_check(usage, prices, activity, scope, baseline_days, code_surface)


# ---------------------------------------------------------------- streams


def usage_stream_daily_cost(spark, data_dir, work_dir=None, product="ASSISTANT", max_files_per_trigger=None):
    """Running daily cost per workspace from the billing stream."""
    ensure_utc(spark)
    return streams.usage_stream_daily_cost(
        spark, table_path(data_dir, "billing_usage"), price_table(spark, data_dir),
        work_dir or fresh_dir(spark, "stream_daily_cost"), product, max_files_per_trigger,
    )


def activity_stream_hourly_counts(spark, data_dir, work_dir=None, max_files_per_trigger=None):
    """Hourly interactions and users per workspace from the event stream."""
    ensure_utc(spark)
    return streams.activity_stream_hourly_counts(
        spark, table_path(data_dir, "assistant_events"), work_dir or fresh_dir(spark, "stream_hourly_events"),
        max_files_per_trigger,
    )


def hourly_cost_by_workspace_stream_window(spark, data_dir, work_dir=None, product="ASSISTANT", max_files_per_trigger=None):
    """Sliding hourly cost windows per workspace from the billing stream."""
    ensure_utc(spark)
    return streams.hourly_cost_by_workspace_stream_window(
        spark, table_path(data_dir, "billing_usage"), price_table(spark, data_dir),
        work_dir or fresh_dir(spark, "stream_windows"), product, max_files_per_trigger=max_files_per_trigger,
    )


def priced_usage_stream_sink(spark, data_dir, work_dir=None, product="ASSISTANT", max_files_per_trigger=None):
    """Priced billing records appended exactly once to a sink."""
    ensure_utc(spark)
    return streams.priced_usage_stream_sink(
        spark, table_path(data_dir, "billing_usage"), price_table(spark, data_dir),
        work_dir or fresh_dir(spark, "stream_priced"), product, max_files_per_trigger,
    )


def activity_stream_dedup(spark, data_dir, work_dir=None, max_files_per_trigger=None):
    """Each event id emitted once from the event stream."""
    ensure_utc(spark)
    return streams.activity_stream_dedup(
        spark, table_path(data_dir, "assistant_events"), work_dir or fresh_dir(spark, "stream_event_dedup"),
        max_files_per_trigger,
    )


def usage_stream_dedup(spark, data_dir, work_dir=None, max_files_per_trigger=None):
    """Each billing record id emitted once from the record stream."""
    ensure_utc(spark)
    return streams.usage_stream_dedup(
        spark, table_path(data_dir, "billing_usage"), work_dir or fresh_dir(spark, "stream_usage_dedup"),
        max_files_per_trigger,
    )


def hourly_cost_watermarked_stream(
    spark, data_dir, work_dir=None, product="ASSISTANT", delay="6 hours", max_files_per_trigger=None
):
    """Final hourly cost per workspace, emitted when the watermark closes each hour."""
    ensure_utc(spark)
    return streams.hourly_cost_watermarked_stream(
        spark, table_path(data_dir, "billing_usage"), price_table(spark, data_dir),
        work_dir or fresh_dir(spark, "stream_watermarked"), product, delay, max_files_per_trigger,
    )


# ---------------------------------------------------------------- building blocks, each over the whole tables


def usage_source(spark, data_dir):
    """Billing records with their nested attribution lifted to flat columns."""
    return usage_table(spark, data_dir)


def price_source(spark, data_dir):
    """The price history with the effective list unit price per row."""
    return price_table(spark, data_dir)


def activity_source(spark, data_dir):
    """The assistant's interaction log with its declared columns."""
    return activity_table(spark, data_dir)


def rolling_window_filter(spark, data_dir, as_of=None, days=30):
    """Billing rows of the rolling window ending at ``as_of``."""
    usage, _, _ = _setup(spark, data_dir)
    return blocks.rolling_window_filter(usage, resolve_scope(usage, as_of, days))


def workspace_filter(spark, data_dir, workspace_id=None):
    """Billing rows of one workspace (all when None)."""
    usage, _, _ = _setup(spark, data_dir)
    return blocks.workspace_filter(usage, workspace_id)


def product_filter(spark, data_dir, product="ASSISTANT", surface=None):
    """Billing rows of one product, optionally of one surface."""
    usage, _, _ = _setup(spark, data_dir)
    return blocks.product_filter(usage, product, surface)


def label_missing(spark, data_dir, product="ASSISTANT"):
    """Attribution fields with NULLs replaced by the reports' labels."""
    usage, _, _ = _setup(spark, data_dir)
    return blocks.label_missing(usage, product)


def status_flags(spark, data_dir, product="ASSISTANT"):
    """User and price status of every priced row."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.status_flags(usage, prices, product)


def list_cost(spark, data_dir, product="ASSISTANT"):
    """Exact quantity-times-price cost of every priced row."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.list_cost(usage, prices, product)


def baseline_variance(spark, data_dir, product="ASSISTANT", days=7):
    """Daily cost per surface and channel against its trailing average."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.baseline_variance(usage, prices, product, days)


def price_join_left(spark, data_dir, product="ASSISTANT"):
    """Point-in-time price join keeping unpriced rows."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.price_join_left(usage, prices, product)


def price_join_inner(spark, data_dir, product="ASSISTANT"):
    """Point-in-time price join dropping unpriced rows."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.price_join_inner(usage, prices, product)


def prior_day_lookup(spark, data_dir, product="ASSISTANT"):
    """Daily workspace cost beside the previous calendar day's."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.prior_day_lookup(usage, prices, product)


def trailing_baseline(spark, data_dir, product="ASSISTANT", days=7):
    """Daily workspace cost beside its trailing average."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.trailing_baseline(usage, prices, product, days)


def outer_reconcile(spark, data_dir, product="ASSISTANT"):
    """Hourly cost and interactions per workspace and user, full outer."""
    usage, prices, activity = _setup(spark, data_dir, with_activity=True)
    return blocks.outer_reconcile(usage, prices, activity, product)


def grouped_totals(spark, data_dir, product="ASSISTANT"):
    """Records, quantity and cost per day, workspace and SKU."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.grouped_totals(usage, prices, product)


def hourly_buckets(spark, data_dir, product="ASSISTANT"):
    """Records and cost per clock hour and workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.hourly_buckets(usage, prices, product)


def distinct_counts(spark, data_dir, product="ASSISTANT"):
    """Exact distinct users, workspaces and agents per day."""
    usage, _, _ = _setup(spark, data_dir)
    return blocks.distinct_counts(usage, product)


def coverage_ratios(spark, data_dir, product="ASSISTANT"):
    """User, agent and price coverage per day."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.coverage_ratios(usage, prices, product)


def unattributed_cost(spark, data_dir, product="ASSISTANT"):
    """Cost without a user per day and workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.unattributed_cost(usage, prices, product)


def effective_unit_price(spark, data_dir, product="ASSISTANT"):
    """Cost over quantity per day and SKU."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.effective_unit_price(usage, prices, product)


def rank_pivot(spark, data_dir, product="ASSISTANT", n=15):
    """Workspace and SKU leaderboards side by side by rank."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.rank_pivot(usage, prices, product, n)


def share_of_total(spark, data_dir, product="ASSISTANT"):
    """Each workspace's lifetime cost and share of all cost."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.share_of_total(usage, prices, product)


def rank_within_group(spark, data_dir, product="ASSISTANT"):
    """Every user's rank by cost inside its workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.rank_within_group(usage, prices, product)


def top_n_per_group(spark, data_dir, product="ASSISTANT", n=3):
    """The costliest SKUs of each workspace."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.top_n_skus(usage, prices, product, n)


def stack_dimensions(spark, data_dir, product="ASSISTANT"):
    """Each priced row once per leaderboard dimension."""
    usage, prices, _ = _setup(spark, data_dir)
    return blocks.stacked_dimensions(usage, prices, product)
