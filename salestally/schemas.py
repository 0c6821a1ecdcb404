"""Schemas and fixed values shared by the sales jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Money types: amounts as charged keep cents; sums widen by ten digits,
# which is also the type Spark gives SUM over DECIMAL(18,2).
AMOUNT = T.DecimalType(18, 2)
TOTAL_AMOUNT = T.DecimalType(28, 2)

SALES_COLUMNS = ("product_id", "quantity", "sale_amount")
TOTALS_COLUMNS = ("product_id", "total_quantity", "total_sale_amount")

ONLINE_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_amount", AMOUNT),
    T.StructField("sale_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("customer_note", T.StringType()),
])

STORE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("delivered_at", T.TimestampType()),
])

STORE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SALES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_amount", AMOUNT),
])

STORE_RECORDS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_amount", AMOUNT),
])

TOTALS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sale_amount", TOTAL_AMOUNT),
])

WAREHOUSE_TOTALS = T.StructType(TOTALS.fields + [
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "online_sales": ONLINE_SALES,
    "store_files": STORE_FILES,
    "store_lines": STORE_LINES,
    "sales_aggregated": WAREHOUSE_TOTALS,
}

# Cells that a CSV reader of the original job took as missing values
# (the documented default NA strings of pandas.read_csv, plus "None").
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Reasons for setting store input aside.
MISSING_COLUMN = "missing_column"
EXTRA_FIELDS = "extra_fields"
BAD_NUMBER = "bad_number"

ONLINE = "online"
STORE = "store"
