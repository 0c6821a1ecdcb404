import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from salestally.plans import quality
from tests import plain_python as pp

RUN = dt.date(2025, 6, 1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    tables_dir = request.getfixturevalue(request.param)
    files = pp.table(tables_dir, "store_files")
    records, facts = pp.read_store_files(files, pp.table(tables_dir, "store_lines"))
    return dict(dir=tables_dir, online=pp.table(tables_dir, "online_sales"), files=files,
                records=records, facts=facts, store=[r for r in records if r["reason"] is None],
                target=pp.table(tables_dir, "sales_aggregated"))


def _dated(data):
    online = [dict(r, day=r["sale_date"], channel="online") for r in data["online"]
              if r["sale_date"] is not None]
    store = [dict(r, day=r["file"]["business_date"], channel="store") for r in data["store"]]
    return [r for r in online + store if pp.complete(r)]


def test_store_file_audit(spark, data):
    got = {r.file_name: tuple(r)[4:] for r in quality.store_file_audit(spark, data["dir"]).collect()}
    want = {}
    for name, f in data["facts"].items():
        recs = [r for r in data["records"] if r["file"]["file_name"] == name]
        ok = [r for r in recs if r["reason"] is None]
        want[name] = (f["header_ok"], len(ok), sum(not pp.complete(r) for r in ok),
                      len(recs) - len(ok)) if f["header_ok"] else (False, 0, 0, 0)
    assert got == want


def test_quarantine_and_excluded_rows(spark, data, out_dir):
    got = quality.quarantine_store_records(spark, data["dir"], out_dir=out_dir).collect()
    want = [(r["file"]["file_name"], r["line_no"], r["reason"], r["raw_record"])
            for r in data["records"] if r["reason"]]
    want += [(n, 1, "missing_column", f["header_line"] or "")
             for n, f in data["facts"].items() if not f["header_ok"]]
    assert Counter(tuple(r) for r in got) == Counter(want)

    report = {(r.source, r.reason): r.rows for r in
              quality.excluded_rows_report(spark, data["dir"], run_date=RUN).collect()}
    cutoff = RUN - dt.timedelta(days=1)
    expect = Counter()
    for r in data["online"]:
        reason = ("null_date" if r["sale_date"] is None else "before_cutoff"
                  if r["sale_date"] < cutoff else "incomplete" if not pp.complete(r) else "kept")
        expect[("online", reason)] += 1
    for r in data["records"]:
        expect[("store", "rejected" if r["reason"] else
                "incomplete" if not pp.complete(r) else "kept")] += 1
    expect[("store", "rejected_file")] += sum(not f["header_ok"] for f in data["facts"].values())
    assert report == {k: v for k, v in expect.items() if v}


def _copies(data):
    lines = defaultdict(list)
    for r in pp.table(data["dir"], "store_lines"):
        lines[r["file_name"]].append((r["line_no"], r["line"]))
    groups = defaultdict(list)
    for f in data["files"]:
        key = (f["store_code"], f["business_date"], tuple(sorted(lines[f["file_name"]])))
        groups[key].append(f)
    out = {}
    for members in groups.values():
        first = min(members, key=lambda f: (f["delivered_at"], f["file_name"]))
        for f in members:
            if f is not first:
                out[f["file_name"]] = first["file_name"]
    return out


def test_redelivered_and_deduplicated_totals(spark, data):
    got = {r.file_name: r.original_file for r in
           quality.redelivered_store_files(spark, data["dir"]).collect()}
    copies = _copies(data)
    assert got == copies
    seen, online = set(), []
    for r in data["online"]:
        if r["sale_id"] not in seen:
            seen.add(r["sale_id"]); online.append(r)
    store = [r for r in data["store"] if r["file"]["file_name"] not in copies]
    want = pp.totals(pp.online_recent(online, RUN) + store)
    got_totals = quality.consolidate_sales_deduplicated(spark, data["dir"], run_date=RUN).collect()
    assert {(r.product_id,): (r.total_quantity, r.total_sale_amount) for r in got_totals} == want


def test_store_delivery_delays(spark, data):
    from collections import defaultdict as dd

    got = {(r.store_code, r.month): r for r in
           quality.store_delivery_delays(spark, data["dir"]).collect()}
    want = dd(list)
    for f in data["files"]:
        d = f["business_date"] + dt.timedelta(days=1)
        end = dt.datetime(d.year, d.month, d.day, tzinfo=pp.UTC)
        hours = (pp._as_utc(f["delivered_at"]) - end).total_seconds() / 3600
        want[(f["store_code"], f["business_date"].replace(day=1))].append(hours)
    assert set(got) == set(want)
    for key, delays in want.items():
        delays.sort()
        row = got[key]
        assert row.files == len(delays)
        assert math.isclose(row.max_delay_hours, delays[-1], rel_tol=1e-9, abs_tol=1e-9)
        target = math.ceil(0.5 * len(delays))
        ranks = [i + 1 for i, v in enumerate(delays)
                 if math.isclose(v, row.median_delay_hours, rel_tol=1e-9, abs_tol=1e-9)]
        assert any(abs(k - target) <= max(1, 0.01 * len(delays)) for k in ranks)
