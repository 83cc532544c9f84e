"""Expressions for dates and ``MM-DD`` calendar days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_IN_LEAP_YEAR = 366

_LEAP_YEAR = 2000
_MONTH_PREFIXES_SQL = ", ".join(f"'{month:02d}-'" for month in range(1, 13))
_DAY_STRINGS_SQL = ", ".join(f"'{day:02d}'" for day in range(1, 32))


def month_day(date: str = "flight_date") -> Column:
    """Format a date as ``MM-DD``. Uses array lookups, which are twice as fast as date formatting."""
    month_sql = f"get(array({_MONTH_PREFIXES_SQL}), month({date}) - 1)"
    day_sql = f"get(array({_DAY_STRINGS_SQL}), day({date}) - 1)"
    return F.expr(f"concat({month_sql}, {day_sql}) AS month_day")


def flight_year(date: str = "flight_date") -> Column:
    """Extract the year from the date; the record's own year field may be inconsistent with it."""
    return F.expr(f"year({date}) AS flight_year")


def flight_month(date: str = "flight_date") -> Column:
    """Extract the month (1 to 12) from the date."""
    return F.expr(f"month({date}) AS flight_month")


def two_digit_year(date: str = "flight_date") -> Column:
    """Return the last two digits of the year."""
    return F.expr(f"year({date}) % 100")


def day_of_week(date: str = "flight_date") -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return F.expr(f"weekday({date}) + 1 AS day_of_week")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def day_of_leap_year(text: str) -> Column:
    """Convert ``MM-DD`` to its 1-based day of a leap year, or null if it is not a strictly valid ``MM-DD``."""
    date_sql = f"try_cast(concat('{_LEAP_YEAR}-', {text}) AS date)"
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^[0-9][0-9]-[0-9][0-9]\z' THEN dayofyear({date_sql}) END"
    )


def is_month_day(text: str) -> Column:
    """Check whether the text is a strictly valid ``MM-DD``, allowing February 29. Returns false for null."""
    return day_of_leap_year(text).isNotNull()


def window_days(start: str, end: str) -> Column:
    """Return the inclusive ``MM-DD`` range between two columns, wrapping at year end; null if either is invalid."""
    start_offset = day_of_leap_year(start) - 1
    day_diff = F.pmod(
        day_of_leap_year(end) - day_of_leap_year(start), DAYS_IN_LEAP_YEAR
    )
    year_start = F.expr(f"DATE '{_LEAP_YEAR}-01-01'")
    offsets = F.sequence(start_offset, start_offset + day_diff)
    return F.transform(
        offsets,
        lambda offset: F.date_format(year_start + offset % DAYS_IN_LEAP_YEAR, "MM-dd"),
    )


def in_day_window(day: Column, start: str, end: str) -> Column:
    """Check whether an ``MM-DD`` is between start and end inclusive, wrapping at year end if ``start > end``."""
    return day.between(start, end) if start <= end else (day >= start) | (day <= end)


def months_of_window(start: str, end: str) -> list[int]:
    """Return the months (1 to 12) containing a day that can match ``in_day_window``."""
    combine = all if start <= end else any
    return [
        month
        for month in range(1, 13)
        if combine([f"{month:02d}-31" >= start, f"{month:02d}-01" <= end])
    ]


def utc_year_start(year: int) -> Column:
    """Return the start of a year in UTC as a timestamp literal, which allows Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_LTZ '{year:04d}-01-01 00:00:00Z'")
