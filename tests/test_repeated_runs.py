"""Jobs run again, late or in another order on a warehouse table that has history."""

import datetime as dt

import pytest

from salestally.plans import daily, steps
from salestally.plans.store_state import quarantined_input
from salestally.plans.ingest import incremental_store_ingest
from salestally.sinks.warehouse import WarehouseTable


def _rows(df):
    return {r.product_id: tuple(r)[1:3] for r in df.collect()}


def test_backfill_of_missed_days_keeps_newer_totals(spark, sf001, out_dir):
    newer = daily.daily_refresh(spark, sf001, "2025-06-01", out_dir=out_dir)
    run = _rows(steps.product_totals(spark, sf001, run_date="2025-06-01"))
    before = _rows(newer)
    after = _rows(daily.backfill_refresh(spark, sf001, "2025-05-20", "2025-05-21", out_dir=out_dir))
    assert {p: after[p] for p in run} == {p: before[p] for p in run} == run
    assert set(before) <= set(after)


def test_load_twice_then_refresh_the_same_date(spark, odd, out_dir):
    first = _rows(daily.load_totals(spark, odd, "2025-06-01", out_dir=out_dir))
    assert _rows(daily.load_totals(spark, odd, "2025-06-01", out_dir=out_dir)) == first
    table = WarehouseTable(spark, f"{out_dir}/warehouse")
    daily.daily_refresh(spark, odd, "2025-06-01", out_dir=out_dir)
    assert table.committed_run_dates("daily") == {"2025-06-01"}


def test_a_stopped_intake_quarantines_each_record_once(spark, odd, out_dir, monkeypatch):
    span = ("2025-01-01", "2025-12-31")
    with monkeypatch.context() as m:
        m.setattr(WarehouseTable, "_append_log", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            incremental_store_ingest(spark, odd, *span, out_dir=out_dir)
    incremental_store_ingest(spark, odd, *span, out_dir=out_dir)
    found = [tuple(r)[:2] for r in quarantined_input(spark, f"{out_dir}/state").collect()]
    assert len(found) == len(set(found)) > 0


def test_steps_are_what_their_names_say(spark, odd):
    stacked = steps.stacked_sales(spark, odd, run_date="2025-06-01").collect()
    complete = steps.complete_sales(spark, odd, run_date="2025-06-01").collect()
    assert sorted(map(tuple, complete)) == sorted(tuple(r) for r in stacked if None not in tuple(r))
    sums = {}
    for product, quantity, amount in complete:
        old = sums.get(product, (0, 0))
        sums[product] = (old[0] + quantity, old[1] + amount)
    assert _rows(steps.product_totals(spark, odd, run_date="2025-06-01")) == sums
    ordered = steps.sorted_product_totals(spark, odd, run_date="2025-06-01").collect()
    assert [r.product_id for r in ordered] == sorted(sums)
    table = _rows(steps.upserted_totals(spark, odd, run_date="2025-06-01"))
    assert {p: table[p] for p in sums} == sums
