import datetime as dt
import os
import time
from collections import defaultdict
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq

from salestally.sinks.warehouse import WarehouseTable
from salestally.streaming import jobs
from tests import plain_python as pp


def _split_by_day(src: str, column: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in ``column`` order; return their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
        time.sleep(0.02)
    return paths


def test_store_stream_any_batching_and_restart(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "landing")
    paths = _split_by_day(f"{sf001}/store_files.parquet", "delivered_at", landing, 6)
    hidden = os.path.join(out_dir, "later")
    os.makedirs(hidden)
    for p in paths[3:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    state = os.path.join(out_dir, "state")
    jobs.stream_store_totals(spark, sf001, out_dir=state, max_files_per_trigger=1,
                             store_files_path=landing)
    for p in paths[3:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    got = jobs.stream_store_totals(spark, sf001, out_dir=state, max_files_per_trigger=2,
                                   store_files_path=landing)
    records, _ = pp.read_store_files(pp.table(sf001, "store_files"), pp.table(sf001, "store_lines"))
    want = pp.totals([r for r in records if r["reason"] is None])
    assert {(r.product_id,): (r.total_quantity, r.total_sale_amount) for r in got.collect()} == want


def test_online_daily_stream_closes_days(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "online")
    _split_by_day(f"{sf001}/online_sales.parquet", "recorded_at", landing, 5)
    state = os.path.join(out_dir, "state")
    got = jobs.stream_online_daily_totals(spark, sf001, out_dir=state, max_files_per_trigger=1,
                                          online_sales_path=landing)
    want = defaultdict(lambda: [0, Decimal("0.00")])
    late = 0
    for r in pp.table(sf001, "online_sales"):
        if r["sale_date"] is None or not pp.complete(r):
            continue
        d = r["sale_date"] + dt.timedelta(days=3)
        closes = dt.datetime(d.year, d.month, d.day, tzinfo=pp.UTC)
        if pp._as_utc(r["recorded_at"]) >= closes:
            late += 1
            continue
        w = want[(r["sale_date"], r["product_id"])]
        w[0] += r["quantity"]; w[1] += r["sale_amount"]
    assert {(r.sale_date, r.product_id): [r.total_quantity, r.total_sale_amount]
            for r in got.collect()} == dict(want)
    assert jobs.late_rows_dropped(spark, state) == late
    versions = WarehouseTable(spark, os.path.join(state, "state")).commits().collect()
    assert sum(1 for v in versions if v.batch_id is not None) == 5
    closed = spark.read.parquet(*[f"{v.path}/closed" for v in versions])
    assert closed.count() > 0


def test_online_upsert_stream(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "online")
    _split_by_day(f"{sf001}/online_sales.parquet", "recorded_at", landing, 3)
    got = jobs.stream_online_upsert(spark, sf001, out_dir=os.path.join(out_dir, "w"),
                                    max_files_per_trigger=1, online_sales_path=landing)
    rows = {r.product_id: r for r in got.collect()}
    target = {r["product_id"] for r in pp.table(sf001, "sales_aggregated")}
    sold = {r["product_id"] for r in pp.table(sf001, "online_sales") if pp.complete(r)}
    assert set(rows) == target | sold
    last = pq.read_table(os.path.join(landing, "part-002.parquet")).to_pylist()
    last_totals = pp.totals(last)
    for (pid,), (q, a) in last_totals.items():
        assert (rows[pid].total_quantity, rows[pid].total_sale_amount) == (q, a)


def _silences(files: list[dict], days: int) -> set:
    """(store, last delivery) of every silence, by going through the deliveries in order."""
    last, alarms = {}, set()
    for f in sorted(files, key=lambda f: f["delivered_at"]):
        now = pp._as_utc(f["delivered_at"])
        alarms |= {(store, t) for store, t in last.items() if now > t + dt.timedelta(days=days)}
        last[f["store_code"]] = now
    return alarms


def test_silent_stores_raise_one_alarm_for_any_batching_and_restart(spark, sf001, out_dir):
    want = _silences(pp.table(sf001, "store_files"), days=7)
    landing, later = os.path.join(out_dir, "landing"), os.path.join(out_dir, "later")
    paths = _split_by_day(f"{sf001}/store_files.parquet", "delivered_at", landing, 7)
    os.makedirs(later)
    for p in paths[4:]:
        os.rename(p, os.path.join(later, os.path.basename(p)))
    run = lambda n: {(r.store_code, r.last_delivery.astimezone(pp.UTC)) for r in jobs.store_feed_alarms(
        spark, sf001, out_dir=os.path.join(out_dir, "split"), max_files_per_trigger=n, store_files_path=landing).collect()}
    early = run(1)
    for p in paths[4:]:
        os.rename(os.path.join(later, os.path.basename(p)), p)
    late = run(2)
    assert len(want) > 5 and early and early < late
    assert late == want
    whole = jobs.store_feed_alarms(spark, sf001, out_dir=os.path.join(out_dir, "whole")).collect()
    assert sorted((r.store_code, r.last_delivery.astimezone(pp.UTC)) for r in whole) == sorted(want)
    assert all(r.deadline - r.last_delivery == dt.timedelta(days=7) for r in whole)
