"""Date helpers. Differences count calendar boundaries crossed, not whole units elapsed."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, datediff, floor, lit

# The last business date covered by the stored tables, used as the default as-of date.
LAST_BUSINESS_DAY = date(2017, 4, 24)

_REFERENCE_SUNDAY = date(1970, 1, 4)


def days_between(start: Column, end: Column) -> Column:
    """Count the day boundaries between two timestamps. For example, 23:00 to 01:00 is 1."""
    return datediff(end, start)


def weeks_between(start: Column, end: Column) -> Column:
    """Count the week boundaries between two timestamps, with weeks starting on Sunday."""
    start_week, end_week = (
        floor(datediff(day, lit(_REFERENCE_SUNDAY)) / 7) for day in (start, end)
    )
    return (end_week - start_week).cast("int")


def years_between(start: Column, end: Column) -> Column:
    """Count the year boundaries between two timestamps. For example, 31 December to 1 January is 1."""
    return F.year(end) - F.year(start)


def week_start(day: date, weeks_back: int = 0) -> date:
    """Return the Sunday that starts the week `weeks_back` calendar weeks before `day`.

    A comparison with this date is pushed down to the Parquet scan, unlike a filter on `weeks_between`.
    """
    return day - timedelta(days=(day - _REFERENCE_SUNDAY).days % 7, weeks=weeks_back)


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return lit(day).cast("timestamp_ntz")


def in_year(timestamp: Column, year: int) -> Column:
    """Check whether a `timestamp_ntz` falls in `year`, using a range to allow Parquet predicate pushdown."""
    return (timestamp >= midnight(date(year, 1, 1))) & (
        timestamp < midnight(date(year + 1, 1, 1))
    )


def as_of_date(as_of: date | None = None) -> Column:
    """Return the job's as-of date, defaulting to the current date."""
    return current_date() if as_of is None else lit(as_of)
