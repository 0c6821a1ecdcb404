"""Upserting a DataFrame into a relational table in one statement.

Spark's JDBC writer can only append or overwrite. The upsert writes the
rows in parallel to a staging table, then runs one set-based statement
that inserts new keys and replaces the measures of existing ones, inside
the database's own transaction, and finally drops the staging table. A
failure leaves the target as it was. Statements are sent through an
``execute(sql)`` callable that the caller provides (for example a DB-API
cursor), so no private Spark API is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from salestally.operators.upsert import check_unique_keys

_QUOTES = {"mysql": "`", "postgresql": '"', "ansi": '"'}


def _q(name: str, dialect: str) -> str:
    mark = _QUOTES[dialect]
    return f"{mark}{name}{mark}"


def upsert_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                     dialect: str = "mysql") -> str:
    """The statement that merges ``staging`` into ``target`` by ``keys``.

    Measures of existing keys are replaced, never added; other columns of
    the target (such as a creation time) keep their values.
    """
    if dialect not in _QUOTES:
        raise ValueError(f"unknown dialect {dialect!r}")
    cols = ", ".join(_q(c, dialect) for c in columns)
    measures = [c for c in columns if c not in keys]
    if dialect == "mysql":
        updates = ", ".join(f"{_q(c, dialect)} = VALUES({_q(c, dialect)})" for c in measures)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    if dialect == "postgresql":
        conflict = ", ".join(_q(k, dialect) for k in keys)
        updates = ", ".join(f"{_q(c, dialect)} = EXCLUDED.{_q(c, dialect)}" for c in measures)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({conflict}) DO UPDATE SET {updates}")
    on = " AND ".join(f"t.{_q(k, dialect)} = s.{_q(k, dialect)}" for k in keys)
    updates = ", ".join(f"{_q(c, dialect)} = s.{_q(c, dialect)}" for c in measures)
    values = ", ".join(f"s.{_q(c, dialect)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def sink_jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
                     execute: Callable[[str], object], properties: dict[str, str] | None = None,
                     dialect: str = "mysql") -> int:
    """Upsert ``df`` into ``table``: insert new keys, replace existing totals, keep the rest.

    Fails before touching the database when a key is null or repeated, and
    before touching ``table`` when a retried task has staged rows twice.
    Returns the number of rows staged. An empty ``df`` does nothing.
    """
    check_unique_keys(df, keys)
    rows = df.count()
    if rows == 0:
        return 0
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    try:
        df.write.jdbc(url, staging, mode="errorifexists", properties=dict(properties or {}))
        check_unique_keys(df.sparkSession.read.jdbc(url, staging, properties=dict(properties or {})), keys)
        execute(upsert_statement(table, staging, keys, df.columns, dialect))
    finally:
        execute(f"DROP TABLE IF EXISTS {staging}")
    return rows
