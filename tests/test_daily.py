import datetime as dt
from decimal import Decimal

import pytest

from salestally.operators.upsert import check_unique_keys, upsert_by_key
from salestally.plans import daily
from tests import plain_python as pp

RUN = dt.date(2025, 6, 1)


def _totals(df):
    return {(r.product_id,): (r.total_quantity, r.total_sale_amount) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_consolidate_sales_matches_plain_python(spark, request, which, out_dir):
    tables_dir = request.getfixturevalue(which)
    got = daily.consolidate_sales(spark, tables_dir, run_date=RUN, out_dir=out_dir)
    assert got.schema.simpleString() == \
        "struct<product_id:bigint,total_quantity:bigint,total_sale_amount:decimal(28,2)>"
    assert _totals(got) == pp.consolidate(tables_dir, RUN)


def test_totals_export_is_sorted_with_header(spark, sf001, out_dir):
    daily.consolidate_sales(spark, sf001, run_date=RUN, out_dir=out_dir)
    import glob
    parts = sorted(glob.glob(f"{out_dir}/totals/part-*.csv"))
    keys = []
    for p in parts:
        with open(p) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "product_id,total_quantity,total_sale_amount"
        keys += [int(line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == len(set(keys)) > 0


def test_extract_online(spark, sf001, out_dir):
    got = daily.extract_online(spark, sf001, run_date=RUN, out_dir=out_dir)
    want = [(r["product_id"], r["quantity"], r["sale_amount"])
            for r in pp.online_recent(pp.table(sf001, "online_sales"), RUN)]
    assert pp.multiset(got.collect()) == pp.multiset(want)


def test_extract_in_store(spark, odd, out_dir):
    got = daily.extract_in_store(spark, odd, out_dir=out_dir)
    records, _ = pp.read_store_files(pp.table(odd, "store_files"), pp.table(odd, "store_lines"))
    want = [(r["file"]["file_name"], r["line_no"], r["product_id"], r["quantity"], r["sale_amount"])
            for r in records if r["reason"] is None]
    assert pp.multiset(got.collect()) == pp.multiset(want)
    quarantined = spark.read.parquet(f"{out_dir}/attempt-*/quarantine")
    assert quarantined.count() == sum(1 for r in records if r["reason"]) + 1


def _expected_refresh(tables_dir, run_date):
    return pp.refresh(pp.table(tables_dir, "sales_aggregated"), pp.consolidate(tables_dir, run_date))


def test_daily_refresh_and_repeat(spark, sf001, out_dir):
    first = daily.daily_refresh(spark, sf001, run_date=RUN, out_dir=out_dir)
    rows = first.collect()
    assert {r.product_id: (r.total_quantity, r.total_sale_amount) for r in rows} == \
        _expected_refresh(sf001, RUN)
    old = {r["product_id"]: r["created_at"] for r in pp.table(sf001, "sales_aggregated")}
    for r in rows:
        if r.product_id in old:
            assert r.created_at.replace(tzinfo=None) == old[r.product_id].replace(tzinfo=None)
    again = daily.daily_refresh(spark, sf001, run_date=RUN, out_dir=out_dir, force=True)
    assert pp.multiset(again.collect()) == pp.multiset(rows)


def test_load_totals(spark, odd, out_dir):
    got = daily.load_totals(spark, odd, run_date=RUN, out_dir=out_dir)
    assert {r.product_id: (r.total_quantity, r.total_sale_amount) for r in got.collect()} == \
        _expected_refresh(odd, RUN)


def test_backfill_matches_daily_runs(spark, sf001, out_dir):
    first, last = dt.date(2025, 5, 1), dt.date(2025, 5, 10)
    got = daily.backfill_refresh(spark, sf001, first, last, out_dir=out_dir)
    online = pp.table(sf001, "online_sales")
    files = pp.table(sf001, "store_files")
    records, _ = pp.read_store_files(files, pp.table(sf001, "store_lines"))
    state = {r["product_id"]: (r["total_quantity"], r["total_sale_amount"])
             for r in pp.table(sf001, "sales_aggregated")}
    day = first
    while day <= last:
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=pp.UTC)
        seen = [r for r in online if pp._as_utc(r["recorded_at"]) < midnight]
        store = [r for r in records if r["reason"] is None
                 and pp._as_utc(r["file"]["delivered_at"]) < midnight]
        for (pid,), v in pp.totals(pp.online_recent(seen, day) + store).items():
            state[pid] = v
        day += dt.timedelta(days=1)
    assert {r.product_id: (r.total_quantity, r.total_sale_amount) for r in got.collect()} == state
    # A restart with the same folders resumes after the last loaded date.
    again = daily.backfill_refresh(spark, sf001, first, last, out_dir=out_dir)
    assert pp.multiset(again.collect()) == pp.multiset(got.collect())


def test_golden_case(spark):
    # Invented rows; each note says which rule keeps or drops the row.
    online = spark.createDataFrame([
        (101, 2, Decimal("40.00"), dt.date(2025, 5, 5)),   # on the cutoff
        (101, 2, Decimal("40.00"), dt.date(2025, 5, 5)),   # repeat counts
        (102, 1, Decimal("15.50"), dt.date(2025, 5, 6)),   # run date
        (103, 4, Decimal("10.00"), dt.date(2025, 5, 9)),   # future
        (101, 9, Decimal("180.00"), dt.date(2025, 5, 4)),  # too old
        (102, 7, Decimal("70.00"), None),                  # null date
        (104, None, Decimal("99.00"), dt.date(2025, 5, 5)),
        (None, 1, Decimal("5.00"), dt.date(2025, 5, 5)),
    ], "product_id bigint, quantity bigint, sale_amount decimal(18,2), sale_date date")
    store = spark.createDataFrame([
        (101, 1, Decimal("20.00")), (101, 2, Decimal("40.00")), (102, 3, Decimal("46.50")),
        (103, -4, Decimal("-10.00")), (101, None, Decimal("8.00")), (105, 5, None),
        (106, 1, Decimal("0.10")), (106, 1, Decimal("0.20")),
    ], "product_id bigint, quantity bigint, sale_amount decimal(18,2)")
    totals = daily.consolidate(daily.online_extract(online, "2025-05-06"), store)
    assert _totals(totals) == {(101,): (7, Decimal("140.00")), (102,): (4, Decimal("62.00")),
                               (103,): (0, Decimal("0.00")), (106,): (2, Decimal("0.30"))}
    target = spark.createDataFrame([
        (101, 50, Decimal("1000.00"), dt.datetime(2025, 1, 1)),
        (104, 3, Decimal("33.00"), dt.datetime(2025, 1, 2)),
        (900, 1, Decimal("9.99"), dt.datetime(2025, 1, 3)),
    ], "product_id bigint, total_quantity bigint, total_sale_amount decimal(28,2), created_at timestamp")
    once = daily.refreshed_table(target, totals, "2025-05-06")
    twice = daily.refreshed_table(once, totals, "2025-05-06")
    want = {101: (7, Decimal("140.00")), 102: (4, Decimal("62.00")), 103: (0, Decimal("0.00")),
            104: (3, Decimal("33.00")), 106: (2, Decimal("0.30")), 900: (1, Decimal("9.99"))}
    for table in (once, twice):
        assert {r.product_id: (r.total_quantity, r.total_sale_amount) for r in table.collect()} == want
    created = {r.product_id: r.created_at for r in twice.collect()}
    assert created[101] == dt.datetime(2025, 1, 1) and created[900] == dt.datetime(2025, 1, 3)
    assert created[102] is not None


def test_empty_updates_leave_target(spark):
    target = spark.createDataFrame([(1, 2, Decimal("3.00"), None)],
                                   "product_id bigint, total_quantity bigint, "
                                   "total_sale_amount decimal(28,2), created_at timestamp")
    empty = spark.createDataFrame([], "product_id bigint, total_quantity bigint, "
                                      "total_sale_amount decimal(28,2)")
    assert pp.multiset(upsert_by_key(target, empty).collect()) == pp.multiset(target.collect())


def test_duplicate_or_null_update_keys_fail(spark):
    bad = spark.createDataFrame([(1, 1, Decimal("1.00")), (1, 2, Decimal("2.00")),
                                 (None, 1, Decimal("1.00"))],
                                "product_id bigint, total_quantity bigint, total_sale_amount decimal(28,2)")
    with pytest.raises(ValueError):
        check_unique_keys(bad, ["product_id"])


def test_refresh_keeps_created_at_of_existing_rows_even_null(spark, odd, out_dir):
    got = {r.product_id: r.created_at for r in
           daily.daily_refresh(spark, odd, run_date=RUN, out_dir=out_dir).collect()}
    old = {r["product_id"]: r["created_at"] for r in pp.table(odd, "sales_aggregated")}
    assert any(v is None for v in old.values())
    for pid, created in old.items():
        want = None if created is None else created.replace(tzinfo=None)
        have = None if got[pid] is None else got[pid].replace(tzinfo=None)
        assert have == want
    new = set(got) - set(old)
    assert new and all(got[p] is not None for p in new)


def test_refresh_with_store_state_equals_full_reading(spark, odd, out_dir):
    import os
    full, kept = os.path.join(out_dir, "full"), os.path.join(out_dir, "kept")
    state = os.path.join(out_dir, "store_state")
    for day in (RUN, RUN + dt.timedelta(days=1)):
        a = daily.daily_refresh(spark, odd, run_date=day, out_dir=full)
        b = daily.daily_refresh(spark, odd, run_date=day, out_dir=kept, store_state_dir=state)
        assert pp.multiset(a.collect()) == pp.multiset(b.collect())
