"""Functions for calendar years, fiscal years and run timestamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTOBER = 10


def period_year(text: Column) -> Column:
    """Extract the calendar year from a valid ``yyyy-MM-dd`` date string, returning null for anything else."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.year(text.try_cast("date")),
    )


def fiscal_year(date_col: Column, start_month: int = OCTOBER) -> Column:
    """Return the fiscal year of a date. Fiscal years are labelled by the calendar year in which they end."""
    return F.year(F.add_months(date_col, (13 - start_month) % 12))


def fiscal_year_for_date(day: date, start_month: int = OCTOBER) -> int:
    """Return the ``fiscal_year`` of a Python date, such as a job's run date."""
    return day.year + (1 < start_month <= day.month)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_minute_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as ``MM_dd_yyyy_HH_mm`` for use in the names of audit copies."""
    return timestamp.strftime("%m_%d_%Y_%H_%M")
