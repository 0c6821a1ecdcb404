"""Typing text cells into the sales schema.

Each parser gives the typed value and a flag telling whether the text was
a valid number, so that bad input can be set aside with a reason instead
of turning silently into a null that a later step drops. The rules are
SQL text over a cell expression (``*_sql``); Column helpers wrap them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salestally.schemas import MISSING_VALUE_TOKENS

_WHOLE_WITH_ZEROS = r"^\s*[+-]?[0-9]+\.0*\s*$"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_missing_sql(cell: str) -> str:
    """Null for a missing-value token, else the cell unchanged."""
    tokens = ", ".join(_sql_string(t) for t in MISSING_VALUE_TOKENS)
    return f"(CASE WHEN {cell} IN ({tokens}) THEN NULL ELSE {cell} END)"


def product_id_sql(cell: str) -> str:
    """A 64-bit integer key, or null.

    Spark's integer cast accepts exactly an optional sign and digits
    (surrounding spaces trimmed) and rejects fractions and overflow.
    """
    return f"try_cast({cell} AS BIGINT)"


def quantity_sql(cell: str) -> str:
    """A whole number of units (``3.0`` is 3; ``3.5`` gives null)."""
    return (f"coalesce(try_cast({cell} AS BIGINT), CASE WHEN {cell} RLIKE r'{_WHOLE_WITH_ZEROS}' "
            f"THEN try_cast(substring_index({cell}, '.', 1) AS BIGINT) END)")


def amount_sql(cell: str) -> str:
    """A finite decimal rounded half up to cents, or null (``inf``, ``$4``, ``1e3``).

    Spark's decimal cast takes plain decimals with an optional sign (spaces
    trimmed) and also exponent forms, which are refused here.
    """
    return (f"CASE WHEN NOT (contains({cell}, 'e') OR contains({cell}, 'E')) "
            f"THEN try_cast({cell} AS DECIMAL(18,2)) END")


PARSERS_SQL = {"product_id": product_id_sql, "quantity": quantity_sql, "sale_amount": amount_sql}


def null_if_missing(cell: str) -> Column:
    return F.expr(null_if_missing_sql(f"`{cell}`"))


def parse_number(column: str, cell: str) -> Column:
    """The typed value of text column ``cell`` under the rule for sales column ``column``."""
    return F.expr(PARSERS_SQL[column](f"`{cell}`"))
