"""Shared steps over the sales table: de-duplication and the time windows reports use.

Sales are appended in arrival order and a re-delivered row is an exact copy of an
earlier one, so every report counts each sale id once.  Filters and column
pruning are applied before the de-duplication so the id shuffle carries only the
rows and columns a report needs; the de-duplication is an aggregate, so even a
sale copied very many times collapses map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day) -> Column:
    """00:00 UTC of a date, as a timestamp literal that parquet filters can use."""
    d = as_date(day)
    return F.lit(dt.datetime(d.year, d.month, d.day))


def week_start(as_of) -> dt.date:
    d = as_date(as_of)
    return d - dt.timedelta(days=d.weekday())


def month_start(as_of) -> dt.date:
    d = as_date(as_of)
    return d.replace(day=1)


def distinct_sales(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sale id, keeping ``columns`` (all when None)."""
    if columns is None:
        return sales.dropDuplicates(["id"])
    # Rows with one id are copies, so comparing the few columns as a whole gives the same rows by hashing alone.
    return sales.select(*dict.fromkeys(["id", *columns])).distinct()


def on_day(as_of) -> Column:
    """created_at falls on the UTC date ``as_of``."""
    d = as_date(as_of)
    return (F.col("created_at") >= midnight(d)) & (F.col("created_at") < midnight(d + dt.timedelta(days=1)))


def since(day) -> Column:
    """created_at at or after 00:00 UTC of ``day``, with no upper bound."""
    return F.col("created_at") >= midnight(day)


def in_range(start, end, whole_end_day: bool = False) -> Column:
    """start 00:00 <= created_at <= end 00:00 UTC.

    Bounds are dates compared with a timestamp, so only the first instant of the end
    day counts; ``whole_end_day=True`` takes the full last day instead.
    """
    c = since(start)
    if start is None:
        c = F.lit(True)
    if end is None:
        return c
    e = as_date(end)
    if whole_end_day:
        return c & (F.col("created_at") < midnight(e + dt.timedelta(days=1)))
    return c & (F.col("created_at") <= midnight(e))
