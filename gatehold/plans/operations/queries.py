"""Flight operations queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.operations import (
    aircraft,
    cancellations,
    congestion,
    connections,
    diversions,
)
from gatehold.sources.tables import read_table


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its aircraft's previous leg and the delay inherited from it."""
    return aircraft.turnarounds(read_table(spark, data_dir, "flights"))


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of propagated delays with their root flight and airport."""
    return aircraft.delay_chains(read_table(spark, data_dir, "flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of same-airline connections that would be missed due to delays at each airport."""
    return connections.missed_connections(read_table(spark, data_dir, "flights"))


def cancelled_flight_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from each cancelled flight to the next departure on the same route."""
    return cancellations.cancelled_flight_waits(read_table(spark, data_dir, "flights"))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay and taxi time by the number of departures scheduled around the same time."""
    return congestion.departure_congestion(read_table(spark, data_dir, "flights"))


def peak_departure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent overdue departures per airport and date."""
    return congestion.peak_departure_backlog(read_table(spark, data_dir, "flights"))


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports where diverted flights land, with the flights' mean final arrival delay."""
    return diversions.diversion_airports(read_table(spark, data_dir, "flights"))
