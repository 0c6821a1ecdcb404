"""salestally: a PySpark engine for consolidating multi-channel sales data.

The daily job reads recent online sales and the CSV files that stores
deliver, brings both to one schema, drops incomplete rows, totals units
and revenue per product and upserts the totals into a warehouse table.
Every step is a plain function over DataFrames, so Catalyst plans the
whole run and Spark executes it in parallel.
"""

__all__ = ["schemas"]
