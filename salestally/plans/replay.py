"""Loading store files that were set aside, once the names in their headers are understood."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.dates import as_date
from salestally.operators.sales import drop_incomplete, totals_by_product
from salestally.plans.daily import (Sources, attempt_folder, commit_run, consolidate, online_extract, store_extract,
                                    warehouse_table)
from salestally.schemas import SALES_COLUMNS, TOTAL_AMOUNT
from salestally.session import run_folder
from salestally.sources.store_files import StoreParse, parse_store_files

#: Names that tills are known to use for required columns.
KNOWN_NAMES = {"Product_ID": "product_id", "qty": "quantity", "amount": "sale_amount"}


def replayed_files(sources: Sources, names: Mapping[str, str]) -> StoreParse:
    """The files that lack a required column, read again with ``names`` for what they call it.

    Lines of other files aren't read again: there are few such files, and their names select the lines.
    """
    aside = sources.store().files.where("NOT header_ok").select(*sources.store_files.columns)
    lines = sources.store_lines.join(aside.select("file_name"), "file_name", "left_semi")
    return parse_store_files(aside, lines, names=names)


def replay_quarantined_files(spark: SparkSession, tables_dir: str, run_date: dt.date | str,
                             names: Mapping[str, str] | None = None, out_dir: str | None = None,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Recover the files set aside for a misnamed column and correct the totals of ``run_date``.

    ``names`` maps header cells to required columns (default: ``KNOWN_NAMES``). Returns per
    recovered product what was recovered and the run's totals with it. These replace the
    product's totals in the warehouse table, in one commit. They are computed from the sources, not added to the
    table, so a repeated replay changes nothing. What still can't be read is written to a new ``quarantine``.
    """
    run_date = as_date(run_date)
    out_dir = out_dir or run_folder(spark, "replay_quarantined_files")
    stage, sources = attempt_folder(out_dir), Sources.read(spark, tables_dir)
    replay = replayed_files(sources, KNOWN_NAMES if names is None else names)
    replay.rejected().write.parquet(f"{stage}/quarantine")
    recovered = totals_by_product(drop_incomplete(replay.sales(), SALES_COLUMNS),
                                  sums={"recovered_quantity": "quantity", "recovered_amount": "sale_amount"})
    before = consolidate(online_extract(sources.online_sales, run_date), store_extract(sources.store()))
    quantity, amount = (F.coalesce(c, F.lit(0)) for c in ("total_quantity", "total_sale_amount"))
    corrected = recovered.join(before, "product_id", "left").select(
        *recovered.columns, (quantity + F.col("recovered_quantity")).alias("total_quantity"),
        (amount + F.col("recovered_amount")).cast(TOTAL_AMOUNT).alias("total_sale_amount"))
    corrected.write.parquet(f"{stage}/corrected")
    corrected = spark.read.parquet(f"{stage}/corrected")
    commit_run(warehouse_table(spark, tables_dir, warehouse_dir or f"{out_dir}/warehouse"), corrected, run_date, "replay")
    return corrected
