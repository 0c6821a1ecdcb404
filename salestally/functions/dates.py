"""Date helpers for run dates and cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> dt.date:
    """A run date from a date or ISO text; today in UTC when not given."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A point in time from a datetime or ISO text; UTC when it names no zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def lookback_cutoff(run_date: Column | dt.date | str | None = None, days: int = 1) -> Column:
    """The first sale date a run keeps: ``run_date`` minus ``days`` days.

    A column gives one cut-off per row; a date or text is folded into a
    literal, so the filter that uses it reaches the Parquet scan.
    """
    if isinstance(run_date, Column):
        return F.date_sub(run_date, days)
    return F.lit(as_date(run_date) - dt.timedelta(days=days))


def utc_midnight(day: Column | dt.date | str) -> Column:
    """The instant 00:00 UTC of a date, as a TIMESTAMP."""
    if isinstance(day, Column):
        return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    d = as_date(day)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))
