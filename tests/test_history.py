"""Tables over time: versions of the warehouse totals, and the restated daily history."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from salestally.plans import daily, history, replay
from salestally.schemas import TABLES
from tests import plain_python as pp

FIRST, LAST = dt.date(2025, 5, 1), dt.date(2025, 5, 8)


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _versions(df):
    return {(r.product_id, r.version): tuple(r)[2:] for r in df.collect()}


def test_versions_begin_when_totals_change(spark, tables_dir, out_dir):
    got = _versions(history.warehouse_totals_history(spark, tables_dir, FIRST, LAST, out_dir=out_dir))
    standing = {product: v[:2] for (product, _), v in got.items() if v[3] is None}
    table = daily.backfill_refresh(spark, tables_dir, FIRST, LAST, out_dir=f"{out_dir}/backfill").collect()
    assert standing == {r.product_id: (r.total_quantity, r.total_sale_amount) for r in table}
    for (product, version), (*totals, _, valid_to) in got.items():
        if valid_to is not None:
            following = got[product, version + 1]
            assert following[2] == valid_to and list(following[:2]) != totals
        assert version == 1 or (product, version - 1) in got
    assert any(version > 2 for _, version in got)


def test_versions_of_later_runs_extend_the_table(spark, tables_dir, out_dir):
    whole = history.warehouse_totals_history(spark, tables_dir, FIRST, LAST, out_dir=f"{out_dir}/whole")
    for last in (FIRST, LAST - dt.timedelta(days=3), LAST, LAST):
        parts = history.warehouse_totals_history(spark, tables_dir, FIRST, last, history_dir=f"{out_dir}/parts")
    assert _versions(parts) == _versions(whole)


def test_totals_that_return_are_a_new_version(spark):
    totals, day = "product_id long, total_quantity long, total_sale_amount decimal(28,2)", dt.date(2025, 1, 1)
    standing = spark.createDataFrame([(1, 10, Decimal(5), 3, None), (2, 1, Decimal(1), 1, None)],
                                     f"{totals}, version int, valid_from date")
    runs = [(1, q, Decimal(5), day + dt.timedelta(days=i)) for i, q in enumerate([10, 11, 11, 10])]
    runs = spark.createDataFrame([*runs, (3, 7, Decimal(7), day)], f"{totals}, run_date date")
    got = {k: (v[0], v[2] and v[2].day, v[3] and v[3].day)
           for k, v in _versions(history.extended_versions(standing, runs)).items()}
    assert got == {(1, 3): (10, None, 2), (1, 4): (11, 2, 4), (1, 5): (10, 4, None), (2, 1): (1, None, None),
                   (3, 1): (7, 1, None)}


def _history(rows, until):
    """The history of all rows that arrived up to ``until``."""
    out = {}
    for date, channel, arrived, r in rows:
        if pp._as_utc(arrived) <= until and date is not None and pp.complete(r):
            q, a, n = out.get((date, channel, r["product_id"]), (0, 0, 0))
            out[date, channel, r["product_id"]] = q + r["quantity"], a + r["sale_amount"], n + 1
    return out


def _modified(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, files in os.walk(folder) for f in files if f.startswith("part-")}


def test_only_touched_dates_are_restated(spark, tables_dir, out_dir):
    since, until = (dt.datetime(2025, 6, day, tzinfo=pp.UTC) for day in (1, 2))
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"), pp.table(tables_dir, "store_lines"))
    rows = [(r["sale_date"], "online", r["recorded_at"], r) for r in pp.table(tables_dir, "online_sales")]
    rows += [(r["file"]["business_date"], "store", r["file"]["delivered_at"], r) for r in records if r["reason"] is None]
    before, after = _history(rows, since), _history(rows, until)
    touched = {date for date, _, arrived, r in rows
               if date is not None and pp.complete(r) and since < pp._as_utc(arrived) <= until}

    def read(df):
        return {(r.sale_date, r.channel, r.product_id): (r.total_quantity, r.total_sale_amount, r.rows) for r in df.collect()}

    folder = f"{out_dir}/daily_history"
    got = read(history.restate_daily_history(spark, tables_dir, since, until, out_dir=out_dir))
    assert touched and got == {k: v for k, v in after.items() if k[0] in touched}
    assert read(spark.read.parquet(folder)) == after == {k: v for k, v in before.items() if k[0] not in touched} | got
    files = _modified(folder)
    again = history.restate_daily_history(spark, tables_dir, since, until, history_dir=folder)
    assert read(again) == got and read(spark.read.parquet(folder)) == after
    kept = {f for f in files if not any(f"sale_date={date}" in f for date in touched)}
    assert kept and all(_modified(folder).get(f) == files[f] for f in kept)


def test_rows_of_one_date_are_not_dealt_to_one_task(spark, out_dir):
    arrived, day = dt.datetime(2025, 6, 1, 12, tzinfo=pp.UTC), dt.date(2025, 6, 1)
    rows = {"online_sales": [(i, i, 1, Decimal(2), day, arrived, None, None) for i in range(3)],
            "store_files": [("a", "S", day, arrived)],
            "store_lines": [("a", 1, "product_id,quantity,sale_amount"), ("a", 2, "7,1,3.00")]}
    for name, found in rows.items():
        spark.createDataFrame(found, TABLES[name]).write.parquet(f"{out_dir}/{name}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        got = history.restate_daily_history(spark, out_dir, "2025-06-01T00:00:00+00:00", "2025-06-02T00:00:00+00:00")
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.product_id: r.total_quantity for r in got.collect()} == {0: 1, 1: 1, 2: 1, 7: 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_replayed_files_correct_the_totals(spark, tables_dir, out_dir):
    run = dt.date(2025, 6, 1)
    files, lines = pp.table(tables_dir, "store_files"), pp.table(tables_dir, "store_lines")
    _, facts = pp.read_store_files(files, lines)
    aside = [f for f in files if not facts[f["file_name"]]["header_ok"]]
    names = {f["file_name"] for f in aside}
    records, again = pp.read_store_files(aside, [r for r in lines if r["file_name"] in names], replay.KNOWN_NAMES)
    found = pp.totals(r for r in records if r["reason"] is None)
    before = pp.consolidate(tables_dir, run)
    want = {k[0]: (q, a, q + before.get(k, (0, 0))[0], a + before.get(k, (0, 0))[1]) for k, (q, a) in found.items()}
    warehouse = f"{out_dir}/warehouse"
    tables = []
    for _ in range(2):
        got = replay.replay_quarantined_files(spark, tables_dir, run, out_dir=out_dir, warehouse_dir=warehouse)
        assert want and {r.product_id: tuple(r)[1:] for r in got.collect()} == want
        tables.append(pp.multiset(daily.warehouse_table(spark, tables_dir, warehouse).read().collect()))
    assert tables[0] == tables[1]
    assert {r[0]: r[1:3] for r in tables[0]} == pp.refresh(
        pp.table(tables_dir, "sales_aggregated"), {(k,): v[2:] for k, v in want.items()})
    nothing = replay.replay_quarantined_files(spark, tables_dir, run, names={"qty": "sale_amount"}, out_dir=f"{out_dir}/x")
    assert nothing.count() == 0
    left = spark.read.parquet(f"{out_dir}/x/attempt-*/quarantine")
    assert pp.multiset(left.select("file_name").collect()) == pp.multiset((n,) for n in names)


def test_an_ambiguous_name_leaves_the_file_aside(spark):
    from salestally.sources.store_files import parse_store_files
    files = spark.createDataFrame([("a", "S", None, None), ("b", "S", None, None)],
                                  "file_name string, store_code string, business_date date, delivered_at timestamp")
    rows = {"a": ["product_id,qty,Qty,sale_amount", "1,2,3,4"], "b": ["product_id,qty,quantity,sale_amount", "1,2,3,4"]}
    lines = spark.createDataFrame([(f, i, t) for f, ts in rows.items() for i, t in enumerate(ts, 1)],
                                  "file_name string, line_no int, line string")
    parse = parse_store_files(files, lines, names={"qty": "quantity", "Qty": "quantity"})
    assert [(r.file_name, r.quantity) for r in parse.sales().collect()] == [("b", 3)]
