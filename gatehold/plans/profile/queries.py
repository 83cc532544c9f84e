"""Delay profile queries over the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.functions.dates import utc_year_start
from gatehold.plans.profile import calendar_day
from gatehold.plans.profile.incremental import IncrementalProfile
from gatehold.plans.profile.report import run_profile_job
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def calendar_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven delay metrics per airport and calendar day."""
    return calendar_day.calendar_day_profile(read_table(spark, data_dir, "flights"))


def daily_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and delayed departure counts and mean delays per airport and date."""
    return calendar_day.with_daily_averages(
        calendar_day.daily_totals(read_table(spark, data_dir, "flights"))
    )


def profile_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly error of predicting each day from the same calendar day in earlier years."""
    return calendar_day.evaluate_walk_forward(read_table(spark, data_dir, "flights"))


def calendar_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job on raw CSV lines and return the numbered report lines."""
    return run_profile_job(
        read_table(spark, data_dir, "flight_lines"), scratch_path(spark, "profile")
    )


def incremental_calendar_profile(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return the profile after each of three incremental loads: records loaded before, during and after ``year``."""
    flights = read_table(spark, data_dir, "flights")
    since_year_start, after_year_end = (
        F.col("loaded_at") >= utc_year_start(year + offset) for offset in (0, 1)
    )
    load_filters = {
        1: ~since_year_start,
        2: since_year_start & ~after_year_end,
        3: after_year_end,
    }
    state = IncrementalProfile(spark, scratch_path(spark, "profile-state"))
    for load_no, load_filter in load_filters.items():
        state.add_load(flights.filter(load_filter), load_no)
    profiles = (
        state.profile(load_no).selectExpr(f"{load_no} AS load_no", "*")
        for load_no in load_filters
    )
    return reduce(DataFrame.unionByName, profiles)
