"""Filters and projections on flights, written to be pushed down to the Parquet scan where possible.

Date filters also prune partitions on tables partitioned by ``year`` and ``month``.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.clock import is_valid_hhmm
from gatehold.functions.dates import in_day_window, month_day, months_of_window
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS

DEPARTURE_COLUMNS = ("origin_id", "flight_date", "dep_delay_minutes")


def all_known(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, ignoring duplicate names."""
    return df.selectExpr(*dict.fromkeys(columns))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(all_known(columns))


def filter_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a null in any of the given columns, the complement of ``filter_complete_rows``."""
    return df.filter(f"NOT ({all_known(columns)})")


def filter_known_departures(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-null origin, date and departure delay."""
    return filter_complete_rows(flights, DEPARTURE_COLUMNS)


def filter_valid_schedule(flights: DataFrame) -> DataFrame:
    """Keep flights whose scheduled departure is a valid HHMM time."""
    return flights.filter(is_valid_hhmm("crs_dep_time"))


def deduplicate_records(flights: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``record_id``, with the given columns.

    Rows that share a ``record_id`` are exact duplicates, so ``distinct`` is sufficient. It also deduplicates
    map-side, before the shuffle.
    """
    return project(flights, ["record_id", *columns]).distinct()


def filter_by_origin(flights: DataFrame, origin_id: int) -> DataFrame:
    """Keep flights departing from the given airport."""
    return flights.filter(F.col("origin_id") == origin_id)


def filter_by_route(flights: DataFrame, origin_id: int, dest_id: int) -> DataFrame:
    """Keep flights from ``origin_id`` to ``dest_id``, in that direction only."""
    return filter_by_origin(flights, origin_id).filter(F.col("dest_id") == dest_id)


def is_partitioned_by_month(flights: DataFrame) -> bool:
    """Return whether the DataFrame has the year and month partition columns."""
    return set(MONTH_PARTITION_EXPRS) <= set(flights.columns)


def _prune_partitions(flights: DataFrame, predicate: str) -> DataFrame:
    return flights.filter(predicate) if is_partitioned_by_month(flights) else flights


def prune_month_partitions(flights: DataFrame, months: Collection[int]) -> DataFrame:
    """Keep only the partitions for the given months. No-op if the input is not partitioned by month."""
    return _prune_partitions(
        flights, f"month IN ({', '.join(map(str, months)) or 'NULL'})"
    )


def filter_by_date(flights: DataFrame, date: dt.date) -> DataFrame:
    """Keep flights on the given date."""
    pruned_df = _prune_partitions(
        flights, f"year = {date.year} AND month = {date.month}"
    )
    return pruned_df.filter(f"flight_date = DATE '{date.isoformat()}'")


def filter_by_calendar_window(flights: DataFrame, start: str, end: str) -> DataFrame:
    """Keep flights within an inclusive ``MM-DD`` range in any year. The range may wrap around the year end."""
    return prune_month_partitions(flights, months_of_window(start, end)).filter(
        in_day_window(month_day(), start, end)
    )


def filter_by_calendar_day(flights: DataFrame, day: str) -> DataFrame:
    """Keep flights on the given ``MM-DD`` in any year."""
    return prune_month_partitions(flights, months_of_window(day, day)).filter(
        month_day() == day
    )


def in_year(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights in the given year."""
    return before_year(since_year(flights, year), year + 1)


def before_year(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights before the given year."""
    return _prune_partitions(flights, f"year < {year:d}").filter(
        f"flight_date < make_date({year:d}, 1, 1)"
    )


def since_year(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights in or after the given year."""
    return _prune_partitions(flights, f"year >= {year:d}").filter(
        f"flight_date >= make_date({year:d}, 1, 1)"
    )


def exclude_year(flights: DataFrame, year: int) -> DataFrame:
    """Exclude flights in the given year, keeping both earlier and later years."""
    pruned_df = _prune_partitions(flights, f"year != {year:d}")
    return pruned_df.filter(
        f"flight_date < make_date({year:d}, 1, 1) OR flight_date > make_date({year:d}, 12, 31)"
    )


def filter_delayed(flights: DataFrame) -> DataFrame:
    """Keep flights with a positive departure delay."""
    return flights.filter("dep_delay_minutes > 0")
