"""Returns matched to sales, against a queue of sold units."""

from collections import Counter, defaultdict, deque

import pytest

from salestally.plans import returns
from tests import plain_python as pp


def queued(rows: list[dict]) -> Counter:
    """(return, sale or None) with the units matched, taken from one queue per product."""
    sold, found = defaultdict(deque), Counter()
    unique = {r["sale_id"]: r for r in rows if r["product_id"] is not None and r["quantity"]}
    for r in sorted(unique.values(), key=lambda r: (r["recorded_at"], r["sale_id"])):
        queue = sold[r["product_id"]]
        if r["quantity"] > 0:
            queue.append([r["sale_id"], r["quantity"]])
            continue
        left = -r["quantity"]
        while left and queue:
            units = min(left, queue[0][1])
            found[r["sale_id"], queue[0][0]] += units
            left, queue[0][1] = left - units, queue[0][1] - units
            if not queue[0][1]:
                queue.popleft()
        if left:
            found[r["sale_id"], None] += left
    return found


@pytest.mark.parametrize("which, span, block", [("sf001", 3600, 100_000), ("odd", 86_400 * 20, 7)])
def test_returns_take_the_oldest_units(spark, request, which, span, block, out_dir, monkeypatch):
    monkeypatch.setattr(returns.unit_ranges, "__defaults__", (span,))
    monkeypatch.setattr(returns.matched_units, "__defaults__", (block,))
    tables_dir = request.getfixturevalue(which)
    rows = pp.table(tables_dir, "online_sales")
    got = returns.match_returns_to_sales(spark, tables_dir, out_dir=out_dir).collect()
    want = queued(rows)
    assert len(got) == len(want) > 50
    assert {(r.return_id, r.sale_id): r.units for r in got} == dict(want)
    by_id = {r["sale_id"]: r for r in rows}
    for r in got:
        for money, sale_id in ((r.refunded, r.return_id), (r.paid, r.sale_id)):
            row = by_id.get(sale_id)
            if row is None or row["sale_amount"] is None:
                assert money is None
            else:
                assert money == pytest.approx(r.units * float(row["sale_amount"]) / row["quantity"])


def test_units_returned_too_early_stay_unmatched(spark):
    # Made-up rows: three units come back after one was sold, and two more after the next sale.
    rows = [(1, 7, 1), (2, 7, -3), (3, 7, 5), (4, 7, -2), (5, 7, 1 << 40), (6, 7, -(1 << 39))]
    sales = spark.createDataFrame(rows, "sale_id long, product_id long, quantity long").selectExpr(
        "*", "CAST(null AS decimal(18,2)) AS sale_amount", "timestamp_seconds(sale_id * 1000) AS recorded_at")
    ranges = returns.unit_ranges(sales, span_seconds=2500)
    got = {(r["return"].sale_id, r.sale.sale_id): r.units for r in returns.matched_units(ranges).collect()}
    assert got == {(2, 1): 1, (4, 3): 2, (6, 3): 3, (6, 5): (1 << 39) - 3}
    assert {r.sale_id: r.unmatched for r in ranges.where("unmatched > 0").collect()} == {2: 2}
