"""Expressions for local times encoded as ``hhmm`` integers: 5 is 00:05 and 2400 is end-of-day midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def is_valid_hhmm(hhmm: str = "crs_dep_time") -> Column:
    """Check whether the value is a valid ``hhmm`` time. Returns null for null input."""
    return F.expr(f"{hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60")


def hhmm_to_hour(hhmm: str = "crs_dep_time") -> Column:
    """Extract the hour (0 to 23) from an ``hhmm`` time; 2400 maps to hour 0."""
    return F.expr(f"int({hhmm} DIV 100 % 24)")


def hhmm_to_minutes(hhmm: str = "crs_dep_time") -> Column:
    """Convert an ``hhmm`` time to minutes since midnight (0 to 1440)."""
    return F.expr(f"{hhmm} DIV 100 * 60 + {hhmm} % 100")


def moment(date: str = "flight_date", hhmm: str = "crs_dep_time") -> Column:
    """Convert a date and ``hhmm`` time to epoch minutes in the airport's local time."""
    return (
        F.expr(f"bigint(unix_date({date})) * {MINUTES_PER_DAY}") + hhmm_to_minutes(hhmm)
    ).alias("moment")


def minutes_to_date(epoch_minutes: str) -> Column:
    """Convert local epoch minutes to a local date."""
    return F.expr(
        f"date_from_unix_date(int(floor(({epoch_minutes}) / {MINUTES_PER_DAY})))"
    )


def format_minutes_as_datetime(epoch_minutes: str) -> Column:
    """Format local epoch minutes as ``yyyy-MM-dd HH:mm``."""
    return F.format_string(
        "%s %02d:%02d",
        minutes_to_date(epoch_minutes).cast("string"),
        F.expr(f"pmod({epoch_minutes}, {MINUTES_PER_DAY}) DIV 60"),
        F.expr(f"pmod({epoch_minutes}, 60)"),
    )
