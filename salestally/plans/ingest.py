"""Incremental intake of store files delivered in a time range.

Each run takes the files delivered after ``since`` and at or before
``until`` that no earlier run has taken, reads them as CSV records,
quarantines what cannot be read and adds the complete records to running
per-product totals (see :mod:`salestally.plans.store_state`). A run stopped
at any point leaves the state as before it, and the next run takes
exactly the files not yet recorded. Because every file is taken once, a
product's count of contributing files adds up across runs like its sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.dates import as_instant
from salestally.plans.daily import Sources
from salestally.plans.store_state import take_new_store_files
from salestally.session import run_folder
from salestally.sources.store_files import DEFAULT_CHUNK_LINES


def incremental_store_ingest(spark: SparkSession, tables_dir: str,
                             since: dt.datetime | str = "2025-05-01T00:00:00+00:00",
                             until: dt.datetime | str = "2025-06-01T00:00:00+00:00",
                             out_dir: str | None = None,
                             chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Take in the store files delivered in (since, until]; return the running totals.

    ``out_dir/state`` holds the totals, the files taken and what could not be
    read; pass the same folder to later runs and restarts.
    """
    out_dir = out_dir or run_folder(spark, "incremental_store_ingest")
    sources = Sources.read(spark, tables_dir)
    window = ((F.col("delivered_at") > F.lit(as_instant(since)))
              & (F.col("delivered_at") <= F.lit(as_instant(until))))
    return take_new_store_files(spark, sources.store_files, sources.store_lines,
                                f"{out_dir}/state", window, chunk_lines)
