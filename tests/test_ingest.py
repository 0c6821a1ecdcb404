import datetime as dt
from collections import defaultdict

from salestally.plans.ingest import incremental_store_ingest
from tests import plain_python as pp

UTC = dt.timezone.utc
SINCE = dt.datetime(2025, 5, 1, tzinfo=UTC)
UNTIL = dt.datetime(2025, 6, 1, tzinfo=UTC)


def _expected(tables_dir):
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"),
                                     pp.table(tables_dir, "store_lines"))
    want = defaultdict(lambda: [0, 0, set()])
    for r in records:
        at = pp._as_utc(r["file"]["delivered_at"])
        if r["reason"] is None and pp.complete(r) and SINCE < at <= UNTIL:
            w = want[r["product_id"]]
            w[0] += r["quantity"]; w[1] += r["sale_amount"]; w[2].add(r["file"]["file_name"])
    return {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def _got(df):
    return {r.product_id: (r.total_quantity, r.total_sale_amount, r.files) for r in df.collect()}


def test_one_run(spark, sf001, out_dir):
    assert _got(incremental_store_ingest(spark, sf001, SINCE, UNTIL, out_dir=out_dir)) == _expected(sf001)


def test_runs_in_parts_and_repeats_take_each_file_once(spark, odd, out_dir):
    mid = dt.datetime(2025, 5, 12, 6, 30, tzinfo=UTC)
    incremental_store_ingest(spark, odd, SINCE, mid, out_dir=out_dir)
    incremental_store_ingest(spark, odd, SINCE, UNTIL, out_dir=out_dir)
    again = incremental_store_ingest(spark, odd, SINCE, UNTIL, out_dir=out_dir)
    assert _got(again) == _expected(odd)
