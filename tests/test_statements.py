"""Jobs that keep tables over several runs: statements, price refreshes, exports, incremental pricing and upserts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from costscope import jobs
from costscope.plans import statements, tables
from costscope.sources.readers import flatten_usage
from costscope.sources.schemas import ACTIVITY_SCHEMA, PRICES_SCHEMA, USAGE_SCHEMA
from tests.builders import event_row, price_row, usage_row, write_table

UTC = dt.timezone.utc


def at(month: int, day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=UTC)


def save(spark, folder, usage, prices=None, events=()):
    write_table(spark, folder, "billing_usage", usage, USAGE_SCHEMA)
    write_table(spark, folder, "list_prices", prices or [price_row("SKU_A", at(1, 1), None, "2.000000")], PRICES_SCHEMA)
    write_table(spark, folder, "assistant_events", list(events), ACTIVITY_SCHEMA)


def part_files(folder: str) -> dict[str, set[str]]:
    return {d: {f for f in os.listdir(os.path.join(folder, d)) if f.startswith("part-")} for d in os.listdir(folder) if "=" in d}


def test_closed_statements_never_change(spark, scratch_dir):
    data, target = f"{scratch_dir}/data", f"{scratch_dir}/statements"
    september = [usage_row("a", at(9, 3)), usage_row("b", at(9, 30), ingestion_date=dt.date(2026, 10, 5))]
    save(spark, data, september)
    first = {tuple(r) for r in jobs.monthly_statement_close(spark, data, target, as_of="2026-10-06").collect()}
    month = dt.date(2026, 9, 1)
    assert {(r[0], r[2], r[4], r[5]) for r in first} == {(month, month, False, 2)}
    # A late record, a second delivery and a new price arrive after the closing.
    late = [usage_row("c", at(9, 4), "3.000000", ingestion_date=dt.date(2026, 10, 6)), usage_row("a", at(9, 3), ingestion_date=dt.date(2026, 10, 9))]
    save(spark, data, [*september, *late], [price_row("SKU_A", at(1, 1), None, "5.000000")])
    second = {tuple(r) for r in jobs.monthly_statement_close(spark, data, target, as_of="2026-10-09").collect()}
    assert first < second
    ((statement, _, usage_month, _, adjustment, records, _, cost),) = second - first
    assert (statement, usage_month, adjustment, records, cost) == (dt.date(2026, 10, 1), month, True, 1, Decimal(15))


def test_statements_price_usage_once(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    save(spark, data, [usage_row("a", at(9, 3)), usage_row("b", at(10, 3)), usage_row("b", at(10, 3))])
    out = jobs.monthly_statement_close(spark, data, f"{scratch_dir}/statements", as_of="2026-10-06")
    # The closed months are written by now; returning the open ones does not read the records again.
    assert "billing_usage" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.usage_month.month, r.billing_records) for r in out.collect()) == [(9, 1), (10, 1)]


def test_statements_read_only_what_they_total(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    save(spark, data, [usage_row("a", at(9, 3), run_as=None), *[usage_row("b", at(9, 3), sku_name="SKU_B")] * 2])
    out = statements.statements(jobs.usage_table(spark, data), jobs.price_table(spark, data))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "usage_quantity" in plan and "workspace_id" not in plan and "identity_metadata" not in plan
    assert sorted((r.currency_code or "", r.billing_records, r.list_cost) for r in out.collect()) == [("", 1, None), ("USD", 1, 2)]


def test_price_refresh_rewrites_only_changed_dates(spark, scratch_dir):
    data, target = f"{scratch_dir}/data", f"{scratch_dir}/priced"
    usage = [usage_row("a", at(9, 3)), usage_row("b", at(9, 20)), usage_row("b", at(9, 20))]
    save(spark, data, usage)
    jobs.priced_usage_table(spark, data, target)
    before = part_files(target)
    save(spark, data, usage, [price_row("SKU_A", at(1, 1), at(9, 10), "2.000000"), price_row("SKU_A", at(9, 10), None, "3.000000")])
    report = jobs.refresh_priced_usage(spark, data, target).collect()
    assert [tuple(r) for r in report] == [(dt.date(2026, 9, 20), 1, Decimal(4), Decimal(6))]
    after = part_files(target)
    assert after["usage_date=2026-09-03"] == before["usage_date=2026-09-03"]
    assert after["usage_date=2026-09-20"] != before["usage_date=2026-09-20"]
    assert spark.read.parquet(target).agg({"list_cost": "sum"}).first()[0] == 8
    assert jobs.refresh_priced_usage(spark, data, target).count() == 0


def test_shared_exports_link_people_without_naming_them(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    names = ["Zoë@example.com", " ZOË@example.com ", "bo@example.com", None]
    save(spark, data, [usage_row(str(i), at(9, 3), run_as=n) for i, n in enumerate(names)], events=[event_row("e", at(9, 3), "zoë@EXAMPLE.com")])
    usage = jobs.shareable_usage_export(spark, data, f"{scratch_dir}/one", secret="one").collect()
    keys = {r.record_id: r.user_key for r in usage}
    assert keys["0"] == keys["1"] != keys["2"] and keys["3"] is None
    events = spark.read.parquet(f"{scratch_dir}/one/activity")
    assert events.first().user_key == keys["0"]
    assert not {"initiated_by", "user_agent"} & set(events.columns) and "run_as" not in usage[0]
    other = jobs.shareable_usage_export(spark, data, f"{scratch_dir}/two", secret="two").collect()
    assert not {r.user_key for r in other if r.user_key} & set(keys.values())


def test_incremental_pricing_starts_with_a_date_without_product_rows(spark, scratch_dir):
    data, target = f"{scratch_dir}/data", f"{scratch_dir}/priced"
    save(spark, data, [usage_row("x", at(9, 1), product="OTHER"), usage_row("a", at(9, 2))])
    runs = [[tuple(r) for r in jobs.priced_usage_incremental(spark, data, target, max_dates=1).collect()] for _ in range(3)]
    assert runs == [[(dt.date(2026, 9, 1), 0, 0)], [(dt.date(2026, 9, 2), 1, 1)], []]
    assert [r.record_id for r in tables.read_priced_usage_incremental(spark, target).collect()] == ["a"]


def test_upsert_holds_each_id_once(spark, scratch_dir):
    data, target = f"{scratch_dir}/data", f"{scratch_dir}/records"
    held = lambda: sorted((r.record_id, r.usage_date.day, r.usage_quantity) for r in jobs.usage_record_upsert(spark, data, target).collect())
    # "b" comes twice, "c" without attribution, and "d" with two dates.
    first = [usage_row("a", at(9, 3)), *[usage_row("b", at(9, 3))] * 2, usage_row("c", at(9, 4), run_as=None, surface=None)]
    save(spark, data, first)
    expected = [("a", 3, 1), ("b", 3, 1), ("c", 4, 1)]
    assert held() == held() == expected
    save(spark, data, [usage_row("a", at(9, 5), "2.000000"), usage_row("d", at(9, 6)), usage_row("d", at(9, 7))])
    *others, last = held()
    assert others == [("a", 5, 2), *expected[1:]] and last[0] == "d"
    save(spark, data, [])
    assert held() == [*others, last]


def test_upsert_shuffles_whole_records_once(spark):
    usage = flatten_usage(spark.createDataFrame([usage_row("a", at(9, 3)), usage_row("a", at(9, 3))], USAGE_SCHEMA))
    once = tables.one_row_per_record(usage)
    assert once.count() == 1
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(usage_date" in plan


def test_upsert_combines_many_copies_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_COPIES", 2)
    rows = [*[usage_row("a", at(9, 3))] * 3, usage_row("b", at(9, 3))]
    once = tables.one_row_per_record(flatten_usage(spark.createDataFrame(rows, USAGE_SCHEMA)))
    assert sorted(r.record_id for r in once.collect()) == ["a", "b"]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan and "rangepartitioning" not in plan
