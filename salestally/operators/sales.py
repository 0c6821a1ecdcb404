"""The transform steps of the daily sales job.

Each function takes and returns a DataFrame and adds only declarative
plan nodes, so Catalyst can push the date filter and the null checks down
to the scans and prune unused columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.functions.dates import lookback_cutoff
from salestally.functions.numbers import PARSERS_SQL, null_if_missing_sql
from salestally.schemas import SALES, SALES_COLUMNS, TOTAL_AMOUNT


def project_columns(df: DataFrame, columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Keep the named columns, in that order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(*columns)


def filter_recent(df: DataFrame, run_date: dt.date | str | Column | None = None,
                  column: str = "sale_date", days: int = 1) -> DataFrame:
    """Keep rows dated on or after ``run_date`` minus ``days``.

    There is no upper bound: rows dated on the run date or later stay.
    Null dates fail the comparison and are left out.
    """
    return df.where(F.col(column) >= lookback_cutoff(run_date, days))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop each row with a null (or NaN) in any of ``columns`` (default: all).

    Written as explicit IS NOT NULL predicates so the optimizer can move
    them below unions and into the scans.
    """
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        ok = c.isNotNull()
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping every row (UNION ALL)."""
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def totals_by_product(df: DataFrame, keys: Sequence[str] = ("product_id",),
                      sums: Mapping[str, str] | None = None) -> DataFrame:
    """Exact sums per key: total_quantity and total_sale_amount by default.

    Spark aggregates in two phases, so a hot product is summed inside each
    map task before the shuffle and never lands whole on one reducer.
    """
    sums = dict(sums or {"total_quantity": "quantity", "total_sale_amount": "sale_amount"})
    aggs = []
    for out, src in sums.items():
        s = F.sum(src)
        if isinstance(df.schema[src].dataType, T.DecimalType):
            s = s.cast(TOTAL_AMOUNT)
        aggs.append(s.alias(out))
    return df.groupBy(*keys).agg(*aggs)


def sort_by_key(df: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Order rows by ascending keys (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def conform_types(df: DataFrame, schema: T.StructType = SALES,
                  strict: bool = True) -> DataFrame:
    """Turn text columns into the typed sales schema, by column name.

    Missing-value tokens become null. Integers may be written ``3.0`` but
    not ``3.5``; amounts are finite decimals rounded half up to cents. With
    ``strict`` a value of another form raises an error instead of turning
    silently into a null that a later step would drop.
    """
    exprs = []
    for field in schema.fields:
        if field.name not in df.columns:
            raise ValueError(f"missing column: {field.name}")
        cell = null_if_missing_sql(f"CAST(`{field.name}` AS STRING)")
        parser = PARSERS_SQL.get(field.name)
        if parser is None:
            value = f"try_cast({cell} AS {field.dataType.simpleString()})"
        else:
            value = f"CAST({parser(cell)} AS {field.dataType.simpleString()})"
            if strict:
                value = (f"CASE WHEN {cell} IS NULL OR {parser(cell)} IS NOT NULL THEN {value} "
                         f"ELSE raise_error(concat('bad value in {field.name}: ', "
                         f"CAST(`{field.name}` AS STRING))) END")
        exprs.append(f"{value} AS `{field.name}`")
    others = [f"`{c}`" for c in df.columns if c not in schema.fieldNames()]
    return df.selectExpr(*exprs, *others)
