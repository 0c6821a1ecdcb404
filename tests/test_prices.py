"""Prices by channel and price levels, against plain versions."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestally.plans import prices
from tests import plain_python as pp


def priced(rows: list[dict]) -> list[dict]:
    return [r for r in rows if None not in (r["product_id"], r["sale_date"], r["quantity"], r["sale_amount"])
            and r["quantity"] > 0 and r["sale_amount"] > 0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_records_at_that_days_online_price(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    online = defaultdict(list)
    for r in priced(pp.table(tables_dir, "online_sales")):
        online[r["product_id"]].append((r["sale_date"], r["recorded_at"], r["sale_id"],
                                        float(r["sale_amount"]) / r["quantity"]))
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"), pp.table(tables_dir, "store_lines"))
    want = defaultdict(lambda: [0, Decimal(0), 0.0])
    for r in records:
        if r["reason"] is None and pp.complete(r) and r["quantity"] > 0:
            known = [o for o in online[r["product_id"]] if o[0] <= r["file"]["business_date"]]
            if known:
                sums = want[r["product_id"]]
                sums[0] += r["quantity"]
                sums[1] += r["sale_amount"]
                sums[2] += r["quantity"] * max(known)[3]
    got = {r.product_id: r for r in prices.store_against_online_prices(spark, tables_dir).collect()}
    assert set(got) == set(want) and len(want) > 20
    for product, (units, amount, there) in want.items():
        r = got[product]
        assert (r.units, r.store_amount) == (units, amount)
        assert r.online_amount == pytest.approx(there)


def least_cost(values: list[float], penalty: float) -> float:
    """The cost of the best cut, by trying every last run."""
    best = [-penalty]
    for end in range(1, len(values) + 1):
        best.append(min(best[s] + penalty + (end - s) * float(np.var(values[s:end])) for s in range(end)))
    return best[-1]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0.0, 0.1, 0.5, 1.0, 1.05, 3.0]), min_size=1, max_size=25),
       st.sampled_from([0.01, 0.1, 1.0]))
def test_levels_cost_the_least(values, penalty):
    starts = prices.level_starts(np.array(values), penalty)
    runs = np.split(np.array(values), starts[1:])
    cost = sum(len(run) * float(np.var(run)) for run in runs) + penalty * (len(runs) - 1)
    assert starts[0] == 0 and cost == pytest.approx(least_cost(values, penalty), abs=1e-9)


def test_level_changes(spark, odd):
    days = defaultdict(lambda: defaultdict(list))
    for r in priced(pp.table(odd, "online_sales")):
        days[r["product_id"]][r["sale_date"]].append(float(r["sale_amount"]) / r["quantity"])
    want = {}
    for product, by_day in days.items():
        dates = sorted(by_day)
        values = np.log([median(by_day[d]) for d in dates])
        starts = [*prices.level_starts(values, 0.1), len(dates)]
        for a, b, c in zip(starts, starts[1:], starts[2:]):
            want[product, dates[b]] = (math.exp(values[a:b].mean()), math.exp(values[b:c].mean()))
    got = {(r.product_id, r.changed_on): (r.old_price, r.new_price)
           for r in prices.price_level_changes(spark, odd).collect()}
    assert set(got) == set(want) and len(want) > 5
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_planted_change_is_found_and_a_steady_price_is_not(spark, out_dir):
    first = dt.date(2025, 1, 1)
    rows = [(product, first + dt.timedelta(days=d), 2, Decimal(20 if product == 1 or d < 12 else 30))
            for product in (1, 2) for d in range(30)]
    (spark.createDataFrame(rows, "product_id long, sale_date date, quantity long, sale_amount decimal(18,2)")
     .selectExpr("*", "1L AS sale_id", "current_timestamp() AS recorded_at", "'' AS order_ref", "'' AS customer_note")
     .write.parquet(f"{out_dir}/online_sales.parquet"))
    change, = prices.price_level_changes(spark, out_dir).collect()
    assert change[:2] == (2, first + dt.timedelta(days=12))
    assert change[2:] == pytest.approx((10, 15))
