"""DataFrame-to-DataFrame operators of the sales jobs."""

from salestally.operators.sales import (
    conform_types,
    drop_incomplete,
    filter_recent,
    project_columns,
    sort_by_key,
    totals_by_product,
    union_sources,
)
from salestally.operators.upsert import check_unique_keys, upsert_by_key

__all__ = [
    "conform_types", "drop_incomplete", "filter_recent", "project_columns",
    "sort_by_key", "totals_by_product", "union_sources",
    "check_unique_keys", "upsert_by_key",
]
