"""The eight reports on a small example whose expected figures were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costscope import jobs
from tests.builders import event_row, price_row, usage_row, write_events, write_prices, write_usage

AS_OF = "2024-03-31"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{text}")


def usage(record_id, start, workspace, user, sku, quantity, surface="CODE", channel="UI", **other):
    return usage_row(
        record_id, at(start), quantity, workspace_id=workspace, run_as=user, sku_name=sku, surface=surface, channel=channel, **other
    )


USAGE = [
    usage("u01", "02-23 10:00", "w1", "ann", "A", "100"),  # before the trend's first day
    usage("u02", "02-24 10:00", "w1", "ann", "A", "14"),
    usage("u03", "03-02 00:00", "w1", "ann", "A", "4"),  # first day of the window
    usage("u04", "03-09 23:59:59", "w1", "ann", "A", "10"),  # last second of the old price
    usage("u05", "03-10 00:00", "w1", "bob", "A", "10", agent_id="g1"),  # first instant of the new price
    usage("u06", "03-10 00:30", "w1", None, "A", "3"),
    usage("u07", "03-12 09:00", "w1", "ann", "X", "8"),  # no price row
    usage("u08", "03-13 09:00", "w1", "ann", "N", "6"),  # a price row without a price
    usage("u09", "03-20 08:00", "w2", "bob", "A", "2"),
    usage("u10", "03-20 08:10", "w2", "bob", "A", "-2"),
    usage("u11", "03-31 23:00", "w1", "cy", "A", "7", surface=None, channel=None),
    usage("u12", "04-01 00:00", "w1", "ann", "A", "100"),  # after the window
    usage("u13", "03-15 12:00", "w1", "ann", "A", "100", product="OTHER"),
]
PRICES = [
    price_row("A", at("01-01"), at("03-10"), "0.50"),
    price_row("A", at("03-10"), None, "1.00"),
    price_row("N", at("01-01"), None, None),
]
EVENTS = [
    event_row("e1", at("03-10 00:05"), "bob", "w1", "web"),
    event_row("e2", at("03-10 00:45"), "bob", "w1", None),
    event_row("e3", at("03-10 00:20"), None, "w1", "web"),
    event_row("e4", at("03-12 09:15"), "ann", "w1", "web"),
    event_row("e5", at("03-01 12:00"), "ann", "w1", "web"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    write_usage(spark, path, USAGE)
    write_prices(spark, path, PRICES)
    write_events(spark, path, EVENTS)
    return path


def number(value):
    return None if value is None else float(value)


def test_billing_records(spark, folder):
    rows = jobs.billing_records(spark, folder, as_of=AS_OF).collect()
    assert [r.record_id for r in rows] == ["u11", "u10", "u09", "u08", "u07", "u06", "u05", "u04", "u03"]
    assert [number(r.list_cost) for r in rows] == [7, -2, 2, None, None, 3, 10, 5, 2]


def test_overlapping_prices_repeat_records(spark, folder, tmp_path):
    write_usage(spark, str(tmp_path), USAGE)
    write_prices(spark, str(tmp_path), [*PRICES, price_row("A", at("03-10"), None, "1.00", currency="EUR")])
    rows = jobs.billing_records(spark, str(tmp_path), as_of=AS_OF).collect()
    assert len(rows) == 14 and sum(r.list_cost or Decimal(0) for r in rows) == 47


def test_grouped_reports_have_the_expected_rows(spark, folder):
    counts = {
        "hourly_detail": 8, "top_cost_drivers": 4, "daily_trend": 6, "metadata_coverage": 7,
        "hourly_activity": 4, "cost_activity_context": 8, "sku_daily_billing": 7,
    }
    assert {name: getattr(jobs, name)(spark, folder, as_of=AS_OF).count() for name in counts} == counts


def test_daily_trend(spark, folder):
    rows = jobs.daily_trend(spark, folder, as_of=AS_OF).collect()
    expected = {
        "03-02": [2, None, 1, 1], "03-09": [5, None, 0.285714, 16.5], "03-10": [13, 5, 0.714286, 17.2],
        "03-13": [None, None, 2.571429, None], "03-20": [0, None, 0, None], "03-31": [7, None, 0, None],
    }
    names = ["list_cost", "prior_day_cost", "prior_7d_avg_cost", "variance_vs_prior_7d"]
    found = {r.usage_date.strftime("%m-%d"): [number(r[n]) for n in names] for r in rows}
    assert found == expected


def test_one_workspace(spark, folder):
    rows = jobs.billing_records(spark, folder, as_of=AS_OF, workspace_id="w2").collect()
    assert [r.record_id for r in rows] == ["u10", "u09"]
    assert jobs.workspace_filter(spark, folder, workspace_id="w2").count() == 2


def test_an_empty_window_is_empty_and_consistent(spark, folder):
    assert jobs.sku_daily_billing(spark, folder, as_of="2023-01-01").count() == 0
    checks = jobs.report_invariant_check(spark, folder, as_of="2023-01-01").collect()
    assert len(checks) == 8 and all(c.passed for c in checks)


def test_personas_tell_skus_apart_and_take_any_surface_name(spark, tmp_path):
    users = [(f"user{i}", "A" if i % 2 else "B") for i in range(8)]
    write_usage(spark, str(tmp_path), [usage(u, "03-02 10:00", "w1", u, sku, "5", surface="V1.2") for u, sku in users])
    write_prices(spark, str(tmp_path), [price_row(sku, at("01-01"), None, "1") for sku in "AB"])
    write_events(spark, str(tmp_path), EVENTS)
    found = jobs.user_usage_clusters(spark, str(tmp_path), k=2).collect()
    assert {r.top_surface for r in found} == {"v1.2"}
    assert len({(r.cluster, dict(users)[r.user_name]) for r in found}) == 2


@pytest.mark.parametrize("job", ["priced_usage_incremental", "daily_cost_late_refresh"])
def test_a_stop_in_the_first_progress_write_loses_no_day(spark, folder, tmp_path, job):
    run = getattr(jobs, job)
    whole = run(spark, folder, target=str(tmp_path / "whole")).collect()
    stopped = tmp_path / "stopped"
    # What a stopped first write leaves behind: a folder without data files.
    (stopped / "progress" / "_temporary").mkdir(parents=True)
    assert sorted(run(spark, folder, target=str(stopped)).collect()) == sorted(whole)
    table = lambda name: spark.read.parquet(str(tmp_path / name / "table")).count()
    run(spark, folder, target=str(stopped))
    assert table("stopped") == table("whole")
