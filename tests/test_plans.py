"""Physical plan shape: each report reads its inputs once, with pushed-down bounds.

The checks run on the executed (final adaptive) plan, after the query has run.
"""

from __future__ import annotations

import re

import pytest

from costscope import jobs
from tests.conftest import data_dir

ONE_SCAN = [
    "billing_records",
    "hourly_detail",
    "top_cost_drivers",
    "daily_trend",
    "metadata_coverage",
    "cost_activity_context",
    "sku_daily_billing",
    "workspace_month_leaderboard",
    "workspace_cost_concentration",
    "user_cost_leaderboard",
    "surface_channel_mix",
    "cost_rollup_subtotals",
    "unattributed_cost_allocation",
    "approx_top_users",
    "retraction_pairing_audit",
    "unit_price_drift_audit",
    "agent_cost_efficiency",
    "baseline_variance",
    "prior_day_lookup",
    "trailing_baseline",
    "outer_reconcile",
    "coverage_ratios",
    "effective_unit_price",
    "rank_pivot",
    "share_of_total",
    "rank_within_group",
    "top_n_per_group",
    "stack_dimensions",
]

WINDOWED = ["billing_records", "hourly_detail", "top_cost_drivers", "metadata_coverage", "sku_daily_billing"]


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


def _final_plan(df) -> str:
    """The executed plan with every adaptive ``Initial Plan`` section (subqueries' too) left out."""
    df.collect()
    out, skip_from = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        if skip_from is not None and _depth(line) >= skip_from:
            continue
        skip_from = None
        if "== Initial Plan ==" in line:
            skip_from = _depth(line)
            continue
        out.append(line)
    return "\n".join(out)


@pytest.mark.parametrize("name", ONE_SCAN)
def test_usage_is_read_once_without_python_or_nested_loops(spark, name):
    plan = _final_plan(getattr(jobs, name)(spark, data_dir("odd")))
    assert len(re.findall(r"FileScan parquet [^\n]*billing_usage", plan)) == 1, plan
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


@pytest.mark.parametrize("name", WINDOWED)
def test_window_bounds_reach_the_scan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "billing_usage" in line)
    assert "GreaterThanOrEqual(usage_date," in scan
    assert "LessThan(usage_date," in scan
    assert "EqualTo(billing_origin_product,ASSISTANT)" in scan
