"""Monthly books against a plain version, in one run and in several."""

import datetime as dt
import glob
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from salestally.plans import books, quality
from tests import plain_python as pp


def month_after(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def closes(month: dt.date, close_days: int) -> dt.datetime:
    return dt.datetime.combine(month_after(month), dt.time(), pp.UTC) + dt.timedelta(days=close_days)


def plain_books(spark, tables_dir: str, close_days: int) -> dict:
    copies = {r.file_name for r in quality.redelivered_store_files(spark, tables_dir).collect()}
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"), pp.table(tables_dir, "store_lines"))
    online = {r["sale_id"]: r for r in pp.table(tables_dir, "online_sales")}.values()
    rows = [("online", r["sale_date"], r["recorded_at"], r) for r in online if r["sale_date"]]
    rows += [("store", r["file"]["business_date"], r["file"]["delivered_at"], r) for r in records
             if r["reason"] is None and r["file"]["file_name"] not in copies]
    want = defaultdict(lambda: [0, Decimal(0)])
    for channel, day, arrived, r in rows:
        if not pp.complete(r):
            continue
        arrived = pp._as_utc(arrived)
        booked = day.replace(day=1)
        if arrived >= closes(booked, close_days):
            booked = (arrived.date().replace(day=1) - dt.timedelta(days=40)).replace(day=1)
            while arrived >= closes(booked, close_days):
                booked = month_after(booked)
        sums = want[booked, day.replace(day=1), channel, r["product_id"]]
        sums[0] += r["quantity"]
        sums[1] += r["sale_amount"]
    return {k: tuple(v) for k, v in want.items()}


def as_dict(df) -> dict:
    rows = df.collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_closed_months_stay_as_they_are(spark, request, which, out_dir):
    tables_dir, kept = request.getfixturevalue(which), os.path.join(out_dir, "kept")
    want = plain_books(spark, tables_dir, 3)
    assert any(booked != month for booked, month, *_ in want)
    run = lambda until=None: as_dict(books.monthly_close(spark, tables_dir, until=until, out_dir=out_dir, books_dir=kept))
    first = run("2025-05-20T12:00:00")
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{kept}/v*/closed/*.parquet")}
    second = run()
    assert second == want
    closed = lambda found: {k: v for k, v in found.items() if k[0] < dt.date(2025, 5, 1)}
    assert closed(first) and closed(first) == closed(second)
    assert all(os.stat(p).st_mtime_ns == t for p, t in files.items())
    versions = len(glob.glob(f"{kept}/v*"))
    assert run() == want and run("2025-06-01") == want
    assert len(glob.glob(f"{kept}/v*")) == versions
