"""Upserting keyed rows into a table held as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique_keys(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job if an update key is null or appears twice.

    The check is an aggregation (partial, then shuffled by key); it returns
    the offending keys, so a caller can show them, and raises when there
    are any. Only the count of bad keys reaches the driver.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .where((F.col("n") > 1) | null_key))
    if bad.limit(1).count() > 0:
        sample = ", ".join(str(tuple(r)) for r in bad.limit(5).collect())
        raise ValueError(f"update keys must be unique and not null; offending keys: {sample}")
    return bad


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str] = ("product_id",),
                  keep: Sequence[str] = ("created_at",),
                  default: dict[str, Column] | None = None) -> DataFrame:
    """Insert new keys, replace the measures of existing keys, keep the rest.

    Measures come from ``updates`` and replace the target's values (they
    are never added). Columns in ``keep`` that ``updates`` lacks keep the
    target's value on a key match; for new keys they take ``default``
    (null when not given). Target rows whose key is not updated are
    unchanged; nothing is deleted. The result is a full outer join on the
    keys, so repeating the same upsert gives the same table.
    """
    keys = list(keys)
    default = default or {}
    measures = [c for c in updates.columns if c not in keys]
    kept = [c for c in keep if c in target.columns and c not in updates.columns]
    t = (target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in target.columns if c not in keys])
         .withColumn("_in_target", F.lit(True)))
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in measures]).withColumn("_updated", F.lit(True))
    joined = t.join(u, keys, "full_outer")
    upd = F.col("_updated").isNotNull()
    existing = F.col("_in_target").isNotNull()
    cols = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        old = F.col(f"_old_{c}")
        if c in measures:
            cols.append(F.when(upd, F.col(f"_new_{c}")).otherwise(old).alias(c))
        elif c in kept and c in default:
            fill = default[c].cast(target.schema[c].dataType)
            cols.append(F.when(existing, old).otherwise(fill).alias(c))
        else:
            cols.append(old.alias(c))
    for c in measures:
        if c not in target.columns:
            cols.append(F.col(f"_new_{c}").alias(c))
    return joined.select(*cols)
