"""Point-in-time price join on hand-built rows, with and without a broadcast.

The rows cover the cases that matter: a start exactly on a price change (start
inclusive, end exclusive), an open-ended price, overlapping intervals that price a
record twice, a gap, a NULL unit price, a key with no price and a negative quantity.
The expected answer is computed by brute force in Python. The reports must also
agree whether or not Spark broadcasts the prices.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costscope import jobs
from costscope.operators.pricing import price_usage
from tests.compare import differences
from tests.conftest import data_dir

T = dt.datetime


def _usage(spark):
    rows = [
        # record_id, sku, start, quantity
        ("r1", "SKU_A", T(2026, 9, 1, 0), Decimal("2.000000")),
        ("r2", "SKU_A", T(2026, 9, 10, 9), Decimal("1.500000")),  # exactly on a change
        ("r3", "SKU_A", T(2026, 9, 10, 8, 59, 59), Decimal("1.000000")),  # just before it
        ("r4", "SKU_A", T(2026, 10, 5), Decimal("-3.000000")),  # a retraction, open price
        ("r5", "SKU_B", T(2026, 9, 15), Decimal("4.000000")),  # overlap: priced twice
        ("r6", "SKU_B", T(2026, 9, 25), Decimal("1.000000")),  # in a gap
        ("r7", "SKU_C", T(2026, 9, 3), Decimal("5.000000")),  # NULL unit price
        ("r8", "SKU_NONE", T(2026, 9, 3), Decimal("5.000000")),  # no price row at all
        ("r9", "SKU_A", T(2026, 9, 1, 0), Decimal("0.000000")),  # zero quantity
    ]
    return spark.createDataFrame(
        [("acct", "AWS", s, "TOKEN_1K", rid, t, q) for rid, s, t, q in rows],
        "account_id string, cloud string, sku_name string, usage_unit string, "
        "record_id string, usage_start_time timestamp, usage_quantity decimal(18,6)",
    )


PRICE_ROWS = [
    # sku, currency, start, end, unit price
    ("SKU_A", "USD", T(2026, 8, 1), T(2026, 9, 10, 9), Decimal("0.100000")),
    ("SKU_A", "USD", T(2026, 9, 10, 9), None, Decimal("0.120000")),
    ("SKU_B", "USD", T(2026, 9, 1), T(2026, 9, 20), Decimal("0.500000")),
    ("SKU_B", "EUR", T(2026, 9, 10), T(2026, 9, 20), Decimal("0.450000")),
    ("SKU_B", "USD", T(2026, 9, 30), None, Decimal("0.550000")),
    ("SKU_C", "USD", T(2026, 8, 1), None, None),
]


def _prices(spark):
    return spark.createDataFrame(
        [("acct", "AWS", s, "TOKEN_1K", c, a, b, p) for s, c, a, b, p in PRICE_ROWS],
        "account_id string, cloud string, sku_name string, usage_unit string, currency_code string, "
        "price_start_time timestamp, price_end_time timestamp, unit_price decimal(18,6)",
    )


def _brute_force(usage_rows, how):
    out = []
    for u in usage_rows:
        hits = [
            (c, p)
            for s, c, a, b, p in PRICE_ROWS
            if s == u.sku_name and a <= u.usage_start_time and (b is None or u.usage_start_time < b)
        ]
        for c, p in hits:
            out.append((u.record_id, c, p, True, None if p is None else u.usage_quantity * p))
        if not hits and how == "left":
            out.append((u.record_id, None, None, False, None))
    return sorted(out, key=lambda r: (r[0], r[1] or ""))


@pytest.fixture
def no_broadcast(spark):
    """Joins as for a price table that is too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _check_price_join(spark, how):
    usage, prices = _usage(spark), _prices(spark)
    priced = price_usage(usage, prices, how=how)
    got = sorted(
        (
            (r.record_id, r.currency_code, r.unit_price, r.price_matched, r.list_cost)
            for r in priced.collect()
        ),
        key=lambda r: (r[0], r[1] or ""),
    )
    assert got == _brute_force(usage.collect(), how)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_price_join_matches_brute_force(spark, how):
    _check_price_join(spark, how)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffled_price_join_matches_brute_force(spark, no_broadcast, how):
    _check_price_join(spark, how)


def test_exact_decimal_cost_is_not_rounded_per_row(spark):
    usage = spark.createDataFrame(
        [("acct", "AWS", "SKU_A", "TOKEN_1K", "x", T(2026, 9, 1), Decimal("0.000001"))] * 3,
        "account_id string, cloud string, sku_name string, usage_unit string, "
        "record_id string, usage_start_time timestamp, usage_quantity decimal(18,6)",
    )
    priced = price_usage(usage, _prices(spark), how="inner")
    total = priced.agg({"list_cost": "sum"}).first()[0]
    assert total == Decimal("0.000000300000")


@pytest.mark.parametrize(
    "job",
    [
        "hourly_detail", "sku_daily_billing", "usage_stream_daily_cost", "hourly_cost_by_workspace_stream_window",
        "hourly_cost_watermarked_stream", "priced_usage_stream_sink",
    ],
)
def test_jobs_agree_without_a_broadcast(spark, request, job):
    folder = data_dir("odd")
    expected = getattr(jobs, job)(spark, folder)
    rows = expected.collect()
    request.getfixturevalue("no_broadcast")
    assert not differences(getattr(jobs, job)(spark, folder).collect(), rows, expected.columns)
