"""Report details that a multiset comparison cannot see: order, the default window, empty windows."""

from __future__ import annotations

import datetime as dt

from costscope import jobs
from tests.conftest import data_dir, duck_over


def test_billing_records_are_newest_first(spark):
    rows = jobs.billing_records(spark, data_dir("odd")).select("usage_start_time", "list_cost").collect()
    keys = [(r.usage_start_time, r.list_cost) for r in rows]
    for (t1, c1), (t2, c2) in zip(keys, keys[1:]):
        assert t1 > t2 or (t1 == t2 and (c2 is None or (c1 is not None and c1 >= c2)))


def test_top_cost_drivers_are_in_rank_order(spark):
    ranks = [r.driver_rank for r in jobs.top_cost_drivers(spark, data_dir("odd")).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    assert len(ranks) <= 15


def test_default_window_ends_at_the_latest_usage_date(spark):
    folder = data_dir("odd")
    con = duck_over(folder)
    latest = con.execute("SELECT max(usage_date) FROM billing_usage").fetchone()[0]
    con.close()
    dates = {r.usage_date for r in jobs.sku_daily_billing(spark, folder).select("usage_date").distinct().collect()}
    assert max(dates) <= latest
    assert min(dates) >= latest - dt.timedelta(days=29)


def test_an_empty_window_gives_empty_reports(spark):
    folder = data_dir("odd")
    for name in ("billing_records", "hourly_detail", "top_cost_drivers", "daily_trend", "sku_daily_billing"):
        assert getattr(jobs, name)(spark, folder, as_of="2020-01-31").count() == 0, name
