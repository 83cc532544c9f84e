"""Trend queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.trends import correlation, daily, scorecards
from gatehold.sources.tables import read_table


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly on-time arrival rate, with cancellation, diversion and aircraft counts."""
    return scorecards.carrier_scorecard(read_table(spark, data_dir, "flights"))


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's schedule padding and its on-time rate with and without padding."""
    return scorecards.schedule_padding(read_table(spark, data_dir, "flights"))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay totals by year, state and airport, including a grand total."""
    return scorecards.delay_rollup(read_table(spark, data_dir, "flights"))


def weekday_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics per airport, weekday and scheduled departure hour."""
    return scorecards.weekday_hour_delays(read_table(spark, data_dir, "flights"))


def airport_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's delay rate and rank with the previous year."""
    return scorecards.year_over_year(read_table(spark, data_dir, "flights"))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's 7-day and 28-day rolling mean delay."""
    return daily.rolling_delay(read_table(spark, data_dir, "flights"))


def disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive days on which most of an airport's departures were delayed."""
    return daily.disruption_spells(read_table(spark, data_dir, "flights"))


def abnormal_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which an airport's mean delay was a high outlier for that month of the year."""
    return daily.abnormal_days(read_table(spark, data_dir, "flights"))


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily mean delays between airports."""
    return correlation.airport_delay_correlation(read_table(spark, data_dir, "flights"))
