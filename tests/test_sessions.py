"""Session cost attribution on hand-built rows, checked against values worked out by hand.

All ids, users, workspaces and prices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costscope import jobs
from tests.builders import event_row, price_row, usage_row, write_events, write_prices, write_usage

DAY = dt.datetime(2026, 3, 2)


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return DAY.replace(hour=hour, minute=minute, second=second)


@pytest.fixture
def folder(spark, scratch_dir):
    write_prices(spark, scratch_dir, [price_row("SKU_A", dt.datetime(2026, 1, 1), None, "1.000000")])
    write_usage(spark, scratch_dir, [
        # ana: hour 10 cost 3, hour 11 cost 2, hour 13 cost 5 (no activity that hour)
        usage_row("u1", at(10, 5), "3.000000"),
        usage_row("u2", at(11, 1), "2.000000"),
        usage_row("u3", at(13, 0), "5.000000"),
        # unpriced SKU and a record without a user: neither reaches the sessions
        usage_row("u4", at(10, 5), "7.000000", sku_name="SKU_NO_PRICE"),
        usage_row("u5", at(10, 5), "11.000000", run_as=None),
        # bob: hour 9 cost 4, split over two sessions exactly one gap apart
        usage_row("u6", at(9, 0), "4.000000", run_as="bob@example.com"),
    ])
    write_events(spark, scratch_dir, [
        # ana, session one: 10:00 and 10:10, the 10:10 event delivered twice
        event_row("e1", at(10, 0)),
        event_row("e2", at(10, 10)),
        event_row("e2", at(10, 10)),
        # ana, session two: 10:50 (40 minutes later) and 11:05
        event_row("e3", at(10, 50)),
        event_row("e4", at(11, 5)),
        # bob: exactly thirty minutes apart, so two sessions; two events inside one minute
        event_row("b1", at(9, 0), user="bob@example.com"),
        event_row("b2", at(9, 30), user="bob@example.com"),
        event_row("b3", at(9, 30, 59), user="bob@example.com"),
        # carol: activity without cost
        event_row("c1", at(12, 0), user="carol@example.com"),
        # no user: never a session
        event_row("n1", at(10, 0), user=None),
    ])
    return scratch_dir


def test_cost_follows_sessions_by_interactions_per_hour(spark, folder):
    out = jobs.session_cost_attribution(spark, folder, as_of=DAY.date(), days=1)
    got = {
        (r.user_name, r.session_start, r.session_end): (r.session_events, r.billed_hours, r.attributed_cost)
        for r in out.collect()
    }
    ana, bob, carol = "ana@example.com", "bob@example.com", "carol@example.com"
    assert got == {
        # hour 10: session one has 2 interactions, session two 1, of cost 3
        (ana, at(10, 0), at(10, 10)): (2, 1, Decimal("2.000000")),
        # hour 10 share 1 and all of hour 11's cost 2
        (ana, at(10, 50), at(11, 5)): (2, 2, Decimal("3.000000")),
        # hour 13 had no interaction of ana's: kept apart, not dropped
        (ana, None, None): (0, 1, Decimal("5.000000")),
        # bob's hour 9 cost 4 split 1 : 2 between his two sessions
        (bob, at(9, 0), at(9, 0)): (1, 1, Decimal("1.333333")),
        (bob, at(9, 30), at(9, 30, 59)): (2, 1, Decimal("2.666667")),
        (carol, at(12, 0), at(12, 0)): (1, 0, Decimal("0.000000")),
    }


def test_attributed_cost_adds_up_to_the_users_priced_cost(spark, folder):
    out = jobs.session_cost_attribution(spark, folder, as_of=DAY.date(), days=1).collect()
    # 3 + 2 + 5 for ana and 4 for bob; unpriced and user-less cost stay out
    assert sum(r.attributed_cost for r in out) == Decimal("14.000000")


def test_a_longer_gap_joins_sessions(spark, folder):
    out = jobs.session_cost_attribution(spark, folder, as_of=DAY.date(), days=1, gap_minutes=45)
    sessions = sorted(
        (r.user_name, r.session_start, r.session_events) for r in out.collect() if r.session_start is not None
    )
    assert sessions == [
        ("ana@example.com", at(10, 0), 4),
        ("bob@example.com", at(9, 0), 3),
        ("carol@example.com", at(12, 0), 1),
    ]
