import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salestally.operators.upsert import upsert_by_key
from salestally.plans import daily


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_online_filters_and_columns_reach_the_scan(spark, sf001):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        sources = daily.Sources.read(spark, sf001)
        plan = _plan(daily.consolidate(daily.online_extract(sources.online_sales, "2025-06-01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scan = next(line for line in plan.splitlines() if "online_sales" in line)
    assert "GreaterThanOrEqual(sale_date,2025-05-31)" in scan
    for column in ("product_id", "quantity", "sale_amount"):
        assert f"IsNotNull({column})" in scan
    schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == \
        ["product_id", "quantity", "sale_amount", "sale_date"]


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)),
                          st.one_of(st.none(), st.integers(-5, 50)),
                          st.one_of(st.none(), st.decimals(-1000, 1000, places=2,
                                                           allow_nan=False, allow_infinity=False))),
                max_size=40)

SALES = "product_id bigint, quantity bigint, sale_amount decimal(18,2)"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, parts=st.integers(1, 5))
def test_totals_ignore_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SALES)
    a = {tuple(r) for r in daily.consolidate(df).collect()}
    b = {tuple(r) for r in daily.consolidate(df.repartition(parts).orderBy("sale_amount")).collect()}
    assert a == b
    complete = [r for r in rows if None not in r]
    assert sum(q for _, q, _ in complete) == sum(t[1] for t in a)
    assert sum((m for _, _, m in complete), Decimal("0")) == sum((t[2] for t in a), Decimal("0"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=st.dictionaries(st.integers(1, 9), st.integers(-5, 5), max_size=6),
       new=st.dictionaries(st.integers(1, 9), st.integers(-5, 5), max_size=6))
def test_upsert_is_idempotent_and_keys_are_the_union(spark, old, new):
    schema = "product_id bigint, total_quantity bigint, total_sale_amount decimal(28,2)"
    target = spark.createDataFrame([(k, v, Decimal(v)) for k, v in old.items()], schema)
    updates = spark.createDataFrame([(k, v, Decimal(v)) for k, v in new.items()], schema)
    once = upsert_by_key(target, updates)
    twice = upsert_by_key(once, updates)
    got = {r.product_id: r.total_quantity for r in once.collect()}
    assert got == {**old, **new}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
