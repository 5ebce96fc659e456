"""Dashboard refresh, cross-report invariants and usage personas."""

from __future__ import annotations

import pytest

from costscope import jobs
from costscope.plans.tables import dashboard_frames, read_dashboard_table
from tests.compare import differences
from tests.conftest import data_dir, duck_over

REPORTS = [
    "billing_records",
    "hourly_detail",
    "top_cost_drivers",
    "daily_trend",
    "metadata_coverage",
    "hourly_activity",
    "cost_activity_context",
    "sku_daily_billing",
]


def _inputs(spark, folder, as_of=None):
    usage = jobs.usage_table(spark, folder)
    prices = jobs.price_table(spark, folder)
    activity = jobs.activity_table(spark, folder)
    return usage, prices, activity, jobs.resolve_scope(usage, as_of)


def test_refresh_writes_each_report_whole(spark, scratch_dir):
    folder = data_dir("odd")
    summary = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, folder, target=scratch_dir).collect()}
    assert sorted(summary) == sorted(REPORTS)
    usage, prices, activity, scope = _inputs(spark, folder)
    frames = dashboard_frames(usage, prices, activity, scope)
    for name in REPORTS:
        written = read_dashboard_table(spark, scratch_dir, name, scope)
        expected = frames[name]
        assert written.columns == expected.columns, name
        assert written.count() == summary[name], name
        assert not differences(written.collect(), expected.collect(), written.columns), name
    again = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, folder, target=scratch_dir).collect()}
    assert again == summary


def test_refresh_of_an_empty_window_writes_empty_tables(spark, scratch_dir):
    folder = data_dir("odd")
    summary = jobs.dashboard_refresh(spark, folder, target=scratch_dir, as_of="2020-01-31").collect()
    assert {r.report: r.row_count for r in summary} == {name: 0 for name in REPORTS}
    usage, prices, activity, scope = _inputs(spark, folder, "2020-01-31")
    frames = dashboard_frames(usage, prices, activity, scope)
    for name in REPORTS:
        written = read_dashboard_table(spark, scratch_dir, name, scope).schema
        # Parquet reads every column back as nullable, so names and types are compared.
        assert [(f.name, f.dataType) for f in written] == [(f.name, f.dataType) for f in frames[name].schema]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_invariants_hold(spark, name):
    rows = jobs.report_invariant_check(spark, data_dir(name)).collect()
    assert len(rows) == 8
    assert all(r.passed for r in rows), [r for r in rows if not r.passed]


def test_usage_personas_cover_each_billed_user_once(spark):
    folder = data_dir("odd")
    con = duck_over(folder)
    exact = dict(
        con.execute(
            """SELECT u.identity_metadata.run_as,
                      CAST(SUM(COALESCE(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default", 0)) AS DOUBLE)
               FROM billing_usage u JOIN list_prices lp
                 ON lp.account_id = u.account_id AND lp.cloud = u.cloud
                AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
                AND lp.price_start_time <= u.usage_start_time
                AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
               WHERE u.billing_origin_product = 'ASSISTANT' AND u.identity_metadata.run_as IS NOT NULL
               GROUP BY 1"""
        ).fetchall()
    )
    con.close()
    first = jobs.user_usage_clusters(spark, folder, k=3, seed=11).collect()
    again = jobs.user_usage_clusters(spark, folder, k=3, seed=11).collect()
    assert sorted(first) == sorted(again)
    users = [r.user_name for r in first]
    assert len(users) == len(set(users))
    assert set(users) == set(exact)
    for r in first:
        assert 0 <= r.cluster < 3
        assert r.list_cost == pytest.approx(exact[r.user_name], rel=1e-9, abs=1e-9)


def test_report_invariant_check_fails_the_run_on_a_mismatch(spark, monkeypatch):
    from costscope.plans import reports

    real = reports.hourly_activity

    def short_by_one_hour(activity, scope):
        # A deliberately broken report for the test: it loses its first hour of events.
        out = real(activity, scope)
        first = out.agg({"event_hour_utc": "min"}).first()[0]
        return out.where(out.event_hour_utc != first)

    monkeypatch.setattr(reports, "hourly_activity", short_by_one_hour)
    checked = jobs.report_invariant_check(spark, data_dir("odd"))
    with pytest.raises(Exception, match="report invariant failed: events_r6_r7"):
        checked.collect()
