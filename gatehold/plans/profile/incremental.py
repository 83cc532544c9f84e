"""Update the calendar-day profile incrementally with each load, without rereading earlier flights."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.functions.measures import sum_columns
from gatehold.plans.profile.calendar_day import (
    DAILY_SCHEMA,
    DAY_KEY,
    DAY_TOTALS,
    daily_totals,
    aggregate_across_years,
)
from gatehold.sources.batches import MergeTable
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS


class IncrementalProfile:
    """Persisted state for an incrementally updated profile.

    Stores daily totals rather than the profile itself: a late-arriving row changes its date's mean, and a mean
    of daily means cannot be recomputed without that date's totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._daily = MergeTable(spark, path, DAILY_SCHEMA, MONTH_PARTITION_EXPRS)

    def add_load(self, flights: DataFrame, load_no: int) -> None:
        """Merge one load of flights. Load numbers must increase; replaying a completed load is a no-op."""
        self._daily.merge(daily_totals(flights), load_no, _merge_daily_totals)

    def totals(self, after_load: int | None = None) -> DataFrame:
        """Return the daily totals for all loads, or as of ``after_load`` (inclusive) if given."""
        return self._daily.read(before=None if after_load is None else after_load + 1)

    def profile(self, after_load: int | None = None) -> DataFrame:
        """Return the profile for all loads, or as of ``after_load`` (inclusive) if given."""
        return aggregate_across_years(self.totals(after_load))


def _merge_daily_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy(*DAY_KEY).agg(*sum_columns(*DAY_TOTALS))
