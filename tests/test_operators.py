"""The reusable operators on small hand-built rows, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costscope.operators.ranking import pivot_by_rank, stack_dimensions, top_n_per_group, with_group_share
from costscope.operators.reconcile import reconcile
from costscope.operators.windows import with_prior_day, with_trailing_avg

D = dt.date


def _series(spark):
    # One series with a gap (3 to 5 September missing) and a second, separate series.
    rows = [("a", D(2026, 9, 1), 10.0), ("a", D(2026, 9, 2), 20.0), ("a", D(2026, 9, 6), 40.0), ("b", D(2026, 9, 2), 5.0)]
    return spark.createDataFrame(rows, "k string, d date, v double")


def test_prior_day_is_the_previous_calendar_date_not_row(spark):
    out = with_prior_day(_series(spark), ["k"], "d", "v", "prior").collect()
    got = {(r.k, r.d): r.prior for r in out}
    assert got == {
        ("a", D(2026, 9, 1)): None,
        ("a", D(2026, 9, 2)): 10.0,
        ("a", D(2026, 9, 6)): None,  # 5 September has no row
        ("b", D(2026, 9, 2)): None,  # series do not see each other
    }


def test_trailing_average_divides_by_the_full_window(spark):
    out = with_trailing_avg(_series(spark), ["k"], "d", "v", 7, "avg").collect()
    got = {(r.k, r.d): r.avg for r in out}
    assert got[("a", D(2026, 9, 1))] == 0.0
    assert got[("a", D(2026, 9, 2))] == pytest.approx(10.0 / 7)
    assert got[("a", D(2026, 9, 6))] == pytest.approx(30.0 / 7)  # 1 and 2 September, absent days as 0
    assert got[("b", D(2026, 9, 2))] == 0.0


def test_reconcile_keeps_unmatched_keys_and_null_keys_apart(spark):
    left = spark.createDataFrame([("u1", 1.0), (None, 2.0), ("u2", 3.0)], "user string, cost double")
    right = spark.createDataFrame([("u1", 5), (None, 7), ("u3", 9)], "who string, events bigint")
    out = reconcile(left, right, [("user_name", "user", "who")], {"cost": 0.0}, {"events": 0}).collect()
    got = sorted((r.user_name or "", r.cost, r.events) for r in out)
    assert got == [("", 0.0, 7), ("", 2.0, 0), ("u1", 1.0, 5), ("u2", 3.0, 0), ("u3", 0.0, 9)]


def test_share_by_join_and_by_window_agree(spark):
    rows = [("m1", "w1", 6.0), ("m1", "w2", 2.0), ("m1", "w3", 0.0), ("m2", "w1", 0.0), (None, "w9", 4.0)]
    df = spark.createDataFrame(rows, "m string, w string, v double")

    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    by_join = sorted((tuple(r) for r in with_group_share(df, ["m"], "v", method="join").collect()), key=key)
    by_window = sorted((tuple(r) for r in with_group_share(df, ["m"], "v", method="window").collect()), key=key)
    assert by_join == by_window
    shares = {(r[0], r[1]): r[3] for r in by_join}
    assert shares[("m1", "w1")] == pytest.approx(0.75)
    assert shares[("m2", "w1")] is None  # a zero total gives no share
    assert shares[(None, "w9")] == 1.0  # a NULL key is its own group


def test_top_n_breaks_ties_by_label_and_pivot_aligns_ranks(spark):
    rows = [("User", "bob", 5.0), ("User", "amy", 5.0), ("User", "cid", 1.0), ("SKU", "S1", 9.0)]
    df = spark.createDataFrame(rows, "dimension_type string, dimension_value string, list_cost double")
    ranked = top_n_per_group(df, ["dimension_type"], "list_cost", "dimension_value", 2, "r")
    got = sorted((r.dimension_type, r.r, r.dimension_value) for r in ranked.collect())
    assert got == [("SKU", 1, "S1"), ("User", 1, "amy"), ("User", 2, "bob")]
    wide = pivot_by_rank(
        ranked, "r", "dimension_type", [("top_user", "User", "dimension_value"), ("top_sku", "SKU", "dimension_value")]
    )
    assert sorted(tuple(r) for r in wide.collect()) == [(1, "amy", "S1"), (2, "bob", None)]


def test_stacking_drops_null_values_only_where_asked(spark):
    df = spark.createDataFrame([("r1", "u1", None, 2.0), ("r2", None, "a1", 3.0)], "id string, u string, a string, c double")
    long = stack_dimensions(df, {"User": F.col("u"), "Agent": F.col("a")}, ["id", "c"], drop_null=("Agent",))
    got = sorted((r.id, r.dimension_type, r.dimension_value or "") for r in long.collect())
    assert got == [("r1", "User", "u1"), ("r2", "Agent", "a1"), ("r2", "User", "")]
