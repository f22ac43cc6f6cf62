"""Calendar arithmetic. A month is represented by the date of its first day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    sequence,
    to_date,
    transform,
    trunc,
    when,
    year,
)

PERIOD = "period"
"""Partition column of date-partitioned tables: the row's year and month as an integer, e.g. 202606."""


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, e.g. 1 from January 31 to February 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_range(start: Column, end: Column) -> Column:
    """Return the months from `start` to `end`, inclusive.

    Avoids `sequence` with a month step, which depends on the session time zone.
    """
    return transform(
        ascending(lit(0), month_diff(start, end)),
        lambda offset: add_months(start, offset),
    )


def ascending(start: Column, end: Column) -> Column:
    """Return the integers or dates from `start` to `end`, inclusive, or null if the sequence would be descending."""
    return when(start <= end, sequence(start, end))


def term_covers(day: Column) -> Column:
    """Check whether `day` is between `start_date` and `end_date`, inclusive. A null `end_date` is open-ended."""
    return (col("start_date") <= day) & term_ends_on_or_after(day)


def term_ends_on_or_after(day: Column | date) -> Column:
    """Check whether the term is open-ended or its `end_date` is on or after `day`."""
    return col("end_date").isNull() | (col("end_date") >= day)


def start_of_day(date_col: Column) -> Column:
    return date_col.cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour. Unlike `date_trunc`, this ignores the session time zone."""
    return start_of_day(to_date(timestamp)) + make_dt_interval(lit(0), hour(timestamp))


def last_closed_month_end(as_of: date) -> date:
    """Return the last day of the last complete month before `as_of`."""
    return as_of.replace(day=1) - timedelta(days=1)


def window_start(as_of: date, days: int) -> date:
    """Return the start date of a window of `days` days ending on `as_of`, inclusive."""
    if days < 1:
        raise ValueError("a window has at least one day")
    return as_of - timedelta(days=days - 1)


def to_period(date_col: Column | str) -> Column:
    return year(date_col) * 100 + month(date_col)


def filter_date_range(
    df: DataFrame, date_col: str, start: date, end: date | None = None
) -> DataFrame:
    """Filter to an inclusive date range with an optional `end`, pruning partitions on `PERIOD` if present."""
    df = df.where(col(date_col).between(start, end) if end else col(date_col) >= start)
    if PERIOD not in df.columns:
        return df
    df = df.where(col(PERIOD) >= to_period(lit(start)))
    return (df.where(col(PERIOD) <= to_period(lit(end))) if end else df).drop(PERIOD)


def filter_by_dates(df: DataFrame, date_col: str, dates: Sequence[date]) -> DataFrame:
    """Filter to the given dates, pruning partitions on `PERIOD` if present."""
    if PERIOD in df.columns:
        df = df.where(
            col(PERIOD).isin(sorted({day.year * 100 + day.month for day in dates}))
        ).drop(PERIOD)
    return df.where(col(date_col).isin(list(dates)))
