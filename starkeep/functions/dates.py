"""Helpers for load timestamps, calendar months and SCD Type 2 validity dates."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    expr,
    floor,
    isnull,
    last_day,
    lit,
    make_date,
    month,
    pmod,
    to_date,
    trunc,
    year,
)

from starkeep.spec import END_DATE, IS_CURRENT, EndDate

# Sentinel end date for a version that has not been superseded.
OPEN_END_DATE = "9999-12-31"


def as_utc(moment: datetime) -> datetime:
    """Convert `moment` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp(moment: datetime) -> Column:
    """Return a UTC `TIMESTAMP_NTZ` literal, independent of the session and system time zones."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def day_of(column: str) -> Column:
    return to_date(column)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given `month_index` value."""
    return last_day(make_date(floor(index / 12), pmod(index, 12) + 1, lit(1)))


def open_end_date() -> Column:
    return expr(f"DATE '{OPEN_END_DATE}'")


def is_current() -> Column:
    """Return the current flag, treating null as false."""
    return expr(f"{IS_CURRENT} IS TRUE")


def exclusive_end_date(convention: EndDate) -> Column:
    """Return the day after a version's last valid day, when the next version should start."""
    return date_add(END_DATE, convention.days_to_successor)


def version_end_columns(
    next_start_date: Column, convention: EndDate
) -> dict[str, Column]:
    """Derive the end date and current flag from the next version's start date (null if none)."""
    end_date = date_sub(next_start_date, convention.days_to_successor)
    return {
        END_DATE: coalesce(end_date, open_end_date()),
        IS_CURRENT: isnull(next_start_date),
    }
