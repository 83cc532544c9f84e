"""Render the delay profile as a sorted text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.text import two_decimals
from gatehold.operators.ranking import number_rows
from gatehold.plans.profile.calendar_day import (
    DAY_TOTALS,
    PROFILE_COLUMNS,
    calendar_day_profile,
)
from gatehold.sources.flight_csv import parse_flights
from gatehold.sources.sinks import write_text

# Report line format and its metrics, in output order.
_LINE_FORMAT = "((%d,%s),List(%s))"
_MEASURES = (
    *DAY_TOTALS,
    "avg_delay",
    "avg_delay_when_delayed",
    "n_days",
    "pct_delayed",
)


def sort_profile(profile: DataFrame) -> DataFrame:
    """Sort by airport ID as a string (9871 follows 11292), then by day, and add row numbers as ``line_no``."""
    return number_rows(
        profile, [F.col("origin_id").cast("string"), "month_day"], "line_no"
    )


def report_line() -> Column:
    """A profile row as ``((11292,03-10),List(90.00, 5.00, 3.00, 23.33, 25.00, 3.00, 60.00))``."""
    measures = F.concat_ws(", ", *map(two_decimals, _MEASURES))
    return F.format_string(_LINE_FORMAT, "origin_id", "month_day", measures).alias(
        "report_line"
    )


def run_profile_job(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build the profile report from CSV lines and write it to ``output_dir/profile``, overwriting previous output."""
    profile = calendar_day_profile(parse_flights(lines, PROFILE_COLUMNS))
    report = sort_profile(profile).select(
        "origin_id", "month_day", "line_no", report_line()
    )
    write_text(report, "report_line", output_dir, "profile", replace=True)
    return report
