"""Approximate and sampled jobs stay inside their stated error bounds.

The exact answers come from DuckDB over the same tables, by brute force.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from costscope import jobs
from tests.conftest import data_dir, duck_over

PRICED = """
    SELECT u.*, CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
    FROM billing_usage u
    JOIN list_prices lp
      ON lp.account_id = u.account_id AND lp.cloud = u.cloud
     AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
     AND lp.price_start_time <= u.usage_start_time
     AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
    WHERE u.billing_origin_product = 'ASSISTANT'
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    con = duck_over(folder)
    yield folder, con
    con.close()


def test_approx_daily_distinct_users(spark, dataset):
    folder, con = dataset
    exact = {
        (d, w): n
        for d, w, n in con.execute(
            """SELECT usage_date, workspace_id, COUNT(DISTINCT identity_metadata.run_as)
               FROM billing_usage
               WHERE billing_origin_product = 'ASSISTANT' AND identity_metadata.run_as IS NOT NULL
               GROUP BY 1, 2"""
        ).fetchall()
    }
    got = {(r.usage_date, r.workspace_id): r.approx_users for r in jobs.approx_daily_distinct_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 10:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_cost_quantiles(spark, dataset):
    folder, con = dataset
    costs = defaultdict(list)
    for w, c in con.execute(f"SELECT workspace_id, CAST(cost AS DOUBLE) FROM ({PRICED}) WHERE cost IS NOT NULL").fetchall():
        costs[w].append(c)
    for v in costs.values():
        v.sort()
    result = jobs.approx_cost_quantiles(spark, folder).collect()
    assert {r.workspace_id for r in result} == set(costs)
    for r in result:
        values = costs[r.workspace_id]
        n = len(values)
        assert r.records == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert hi > lo, f"{got} is not a cost of {r.workspace_id}"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.workspace_id, q, got, lo, hi, n)


def test_approx_top_users(spark, dataset):
    folder, con = dataset
    as_of = con.execute("SELECT max(usage_date) FROM billing_usage").fetchone()[0]
    rows = con.execute(
        f"""SELECT COALESCE(identity_metadata.run_as, 'Unattributed'), CAST(SUM(cost) AS DOUBLE)
            FROM ({PRICED})
            WHERE usage_date BETWEEN DATE '{as_of}' - 29 AND DATE '{as_of}'
            GROUP BY 1"""
    ).fetchall()
    exact = {u: c or 0.0 for u, c in rows}
    total = sum(exact.values())
    got = {r.user_name: r.est_cost for r in jobs.approx_top_users(spark, folder).collect()}
    for user, cost in exact.items():
        if cost >= 0.01 * total:
            assert user in got, user
        if cost < 0.005 * total:
            assert user not in got, user
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * total, user


def test_sampled_monthly_cost_is_seeded_and_unbiased(spark):
    folder = data_dir("sf0.01")
    first = sorted(jobs.sampled_monthly_cost(spark, folder, fraction=0.2, seed=5).collect())
    again = sorted(jobs.sampled_monthly_cost(spark, folder, fraction=0.2, seed=5).collect())
    assert first == again
    con = duck_over(folder)
    exact = {
        (m, a): (n, float(c or 0))
        for m, a, n, c in con.execute(
            f"SELECT date_trunc('month', usage_date)::DATE, account_id, COUNT(*), SUM(cost) FROM ({PRICED}) GROUP BY 1, 2"
        ).fetchall()
    }
    con.close()
    for r in first:
        n, cost = exact[(r.usage_month, r.account_id)]
        assert r.sampled_records <= n
        # With at least 2,000 priced rows a 20% sample has a relative error far below 25%.
        if n >= 2000:
            assert abs(r.est_cost - cost) <= 0.25 * abs(cost), (r, cost)


def test_sampled_monthly_cost_default_fraction_runs(spark):
    out = jobs.sampled_monthly_cost(spark, data_dir("odd"))
    assert out.columns == ["usage_month", "account_id", "sampled_records", "est_cost"]
    out.collect()
