"""Estimation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.estimates import confidence, sketches
from gatehold.session import scratch_path
from gatehold.sources.sinks import store
from gatehold.sources.tables import read_table


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per route."""
    return sketches.route_percentiles(read_table(spark, data_dir, "flights"))


def approx_quartiles_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and all-time delay quartiles per airport by merging stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_delay_sketches(
        read_table(spark, data_dir, "flights")
    )
    return sketches.estimate_quartiles_from_sketches(
        store(monthly_sketches, scratch_path(spark, "delay-summaries"))
    )


def approx_delayed_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and all-time distinct delayed aircraft per airport by merging stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_aircraft_sketches(
        read_table(spark, data_dir, "flights")
    )
    return sketches.estimate_distinct_aircraft(
        store(monthly_sketches, scratch_path(spark, "aircraft-summaries"))
    )


def delay_mean_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean delay per airport and calendar day."""
    return confidence.delay_mean_confidence(read_table(spark, data_dir, "flights"))
