"""Products on the same receipts against a plain count."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from salestally.plans import baskets, quality
from tests import plain_python as pp


@pytest.mark.parametrize("which, block", [("sf001", 200), ("odd", 2)])
def test_pairs_and_lift(spark, request, which, block, out_dir, monkeypatch):
    monkeypatch.setattr(baskets.pairs_on_receipts, "__defaults__", (block,))
    tables_dir = request.getfixturevalue(which)
    copies = {r.file_name for r in quality.redelivered_store_files(spark, tables_dir).collect()}
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"), pp.table(tables_dir, "store_lines"))
    receipts = defaultdict(set)
    for r in records:
        name = r["file"]["file_name"]
        if name not in copies and r["reason"] is None and None not in (r["receipt_no"], r["product_id"], r["quantity"]) \
                and r["quantity"] > 0:
            receipts[name, r["receipt_no"]].add(r["product_id"])
    alone = Counter(p for products in receipts.values() for p in products)
    both = Counter(pair for products in receipts.values() for pair in combinations(sorted(products), 2))
    got = {(r.product_a, r.product_b): (r.receipts, r.lift)
           for r in baskets.products_bought_together(spark, tables_dir, out_dir=out_dir).collect()}
    assert len(both) > 50
    assert got == {(a, b): (n, n * len(receipts) / (alone[a] * alone[b])) for (a, b), n in both.items()}


def test_a_large_receipt_is_dealt_to_many_tasks(spark):
    bought = spark.createDataFrame([("f", "1", p) for p in range(60)] + [("f", "2", 1), ("f", "2", 5)],
                                   "file_name string, receipt_no string, product_id long")
    sizes = bought.groupBy("file_name", "receipt_no").count().withColumnRenamed("count", "products")
    pairs = pp.multiset(baskets.pairs_on_receipts(bought, sizes, block=7).collect())
    assert pairs == Counter(combinations(range(60), 2)) + Counter([(1, 5)])
