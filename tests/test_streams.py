"""Stream jobs on small hand-built arrivals: watermark semantics, de-duplication, restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from decimal import Decimal

from costscope import jobs
from tests.builders import arrive_in_order, price_row, usage_row, write_prices, write_usage

T = dt.datetime
HOUR = dt.timedelta(hours=1)


def _hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def _watermark_brute_force(batches, delay: dt.timedelta, price: Decimal):
    """Spark's windowed-append semantics, simulated micro-batch by micro-batch.

    Each batch closes (emits) the hours that end at or before its watermark, the
    latest start seen in earlier batches minus the delay. A row is dropped when its
    hour was already closed by an earlier batch. After the last data batch, one more
    batch closes what the final watermark allows.
    """
    latest = None
    closed_at = None  # the watermark with which the previous batch closed hours
    kept = defaultdict(lambda: [0, Decimal(0)])
    for rows in batches:
        current = None if latest is None else latest - delay
        for ws, start, qty in rows:
            if closed_at is not None and _hour(start) + HOUR <= closed_at:
                continue
            k = kept[(_hour(start), ws)]
            k[0] += 1
            k[1] += Decimal(qty) * price
        closed_at = current
        batch_max = max(start for _, start, _ in rows)
        latest = batch_max if latest is None else max(latest, batch_max)
    final = latest - delay
    return sorted(
        (h, h + HOUR, ws, n, cost) for (h, ws), (n, cost) in kept.items() if h + HOUR <= final
    )


def test_watermarked_hourly_cost_matches_simulation(spark):
    folder = tempfile.mkdtemp(prefix="costscope-wm-")
    write_prices(spark, folder, [price_row("SKU_A", T(2026, 1, 1), None, "0.100000")])
    w1, w2 = "1000000000000001", "1000000000000002"
    batches = [
        [(w1, T(2026, 9, 1, 10, 5), "1"), (w1, T(2026, 9, 1, 10, 30), "2"), (w2, T(2026, 9, 1, 11, 10), "3")],
        # 09:20 is behind the watermark, but its hour has not been closed yet: kept.
        [(w1, T(2026, 9, 1, 9, 20), "5"), (w1, T(2026, 9, 1, 10, 40), "1"), (w2, T(2026, 9, 1, 13, 15), "2")],
        [(w1, T(2026, 9, 1, 10, 50), "7"), (w2, T(2026, 9, 1, 12, 30), "1"), (w1, T(2026, 9, 1, 15, 0), "4")],
        # 11:30 arrives after the previous batch closed its hour: dropped.
        [(w2, T(2026, 9, 1, 11, 30), "9"), (w1, T(2026, 9, 1, 15, 30), "1")],
    ]
    n = 0
    for i, rows in enumerate(batches):
        built = []
        for ws, start, qty in rows:
            n += 1
            built.append(usage_row(f"rec-{n}", start, quantity=qty, workspace_id=ws))
        write_usage(spark, folder, built, append=i > 0)
    arrive_in_order(folder, "billing_usage")
    result = jobs.hourly_cost_watermarked_stream(spark, folder, delay="1 hour", max_files_per_trigger=1)
    got = sorted(
        (r.hour_utc, r.hour_end_utc, r.workspace_id, r.billing_records, r.list_cost) for r in result.collect()
    )
    expected = _watermark_brute_force(batches, HOUR, Decimal("0.1"))
    assert got == expected
    assert [g[0].hour for g in got] == [9, 10, 11, 12, 13]
    assert got[2][3] == 1  # the dropped 11:30 record is not in its hour


def test_usage_dedup_survives_restart_and_late_copies(spark):
    folder = tempfile.mkdtemp(prefix="costscope-dedup-")
    work = tempfile.mkdtemp(prefix="costscope-dedup-work-")
    first = [usage_row(f"r{i}", T(2026, 9, 1, i)) for i in range(5)]
    write_usage(spark, folder, first + [first[0]])  # a copy inside the same file
    out1 = jobs.usage_stream_dedup(spark, folder, work_dir=work)
    assert sorted(r.record_id for r in out1.collect()) == [f"r{i}" for i in range(5)]
    # Days later: copies of r1 and r3 arrive with a new record r9 and a correction.
    later = [first[1], first[3], usage_row("r9", T(2026, 9, 2)),
             usage_row("r1-retraction", T(2026, 9, 1, 1), quantity="-1.000000", record_type="RETRACTION")]
    write_usage(spark, folder, later, append=True)
    arrive_in_order(folder, "billing_usage")
    out2 = jobs.usage_stream_dedup(spark, folder, work_dir=work)
    ids = sorted(r.record_id for r in out2.collect())
    assert ids == sorted([f"r{i}" for i in range(5)] + ["r9", "r1-retraction"])


def test_running_daily_cost_takes_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="costscope-daily-")
    work = tempfile.mkdtemp(prefix="costscope-daily-work-")
    write_prices(spark, folder, [price_row("SKU_A", T(2026, 1, 1), None, "0.500000")])
    write_usage(spark, folder, [usage_row("a", T(2026, 9, 1, 3), "2"), usage_row("b", T(2026, 9, 2, 3), "1")])
    jobs.usage_stream_daily_cost(spark, folder, work_dir=work).collect()
    # A row for 1 September lands 20 days late, plus an unpriced unit.
    write_usage(
        spark,
        folder,
        [usage_row("c", T(2026, 9, 1, 8), "4", ingestion_date=dt.date(2026, 9, 21)),
         usage_row("d", T(2026, 9, 1, 9), "4", usage_unit="token_1k")],
        append=True,
    )
    arrive_in_order(folder, "billing_usage")
    out = jobs.usage_stream_daily_cost(spark, folder, work_dir=work)
    got = {r.usage_date: (r.billing_records, r.priced_records, r.list_cost) for r in out.collect()}
    assert got == {
        dt.date(2026, 9, 1): (3, 2, Decimal("3.000000000000")),
        dt.date(2026, 9, 2): (1, 1, Decimal("0.500000000000")),
    }
