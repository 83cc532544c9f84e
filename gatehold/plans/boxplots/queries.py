"""Box plot queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.boxplots import destinations, report, routes
from gatehold.plans.defaults import CHICAGO, DENVER, REPORT_DATE, REPORT_YEAR
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def all_route_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plots per route, for all flights and for delayed flights only."""
    return routes.daily_route_boxplots(read_table(spark, data_dir, "flights"))


def airport_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plots over each airport's full history."""
    return routes.airport_boxplots(read_table(spark, data_dir, "flights"))


def outlier_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose delay exceeds the upper fence for their route and year."""
    return routes.outlier_flights(read_table(spark, data_dir, "flights"))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 busiest destinations per airport and date."""
    return destinations.top_destinations(read_table(spark, data_dir, "flights"))


def all_destination_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots for the 50 busiest destinations per airport and year, with destination names."""
    flights = read_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airport_lookup")
    return destinations.yearly_destination_boxplots(flights, airports)


def _route_variant(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    return routes.route_boxplot(flights, DENVER, CHICAGO, REPORT_YEAR, [variant]).drop(
        "variant"
    )


def route_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plots for the default route and year, including on-time flights."""
    return _route_variant(spark, data_dir, "all")


def route_boxplot_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily box plots for the default route and year, using delayed flights only."""
    return _route_variant(spark, data_dir, "delayed")


def _destination_variant(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airport_lookup")
    boxplots = destinations.destination_boxplot(
        flights, airports, DENVER, REPORT_DATE, variants=[variant]
    )
    return boxplots.drop("variant")


def destination_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-destination box plots for the default airport and date, including on-time flights."""
    return _destination_variant(spark, data_dir, "all")


def destination_boxplot_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-destination box plots for the default airport and date, using delayed flights only."""
    return _destination_variant(spark, data_dir, "delayed")


def route_boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default route's box plots from raw CSV lines and write them as text."""
    lines = read_table(spark, data_dir, "flight_lines")
    return report.run_route_job(
        lines, scratch_path(spark, "route-boxplots"), DENVER, CHICAGO, REPORT_YEAR
    )


def destination_boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default airport's destination box plots from raw CSV lines and write them as text."""
    lines = read_table(spark, data_dir, "flight_lines")
    airports = read_table(spark, data_dir, "airport_lookup")
    output_dir = scratch_path(spark, "destination-boxplots")
    return report.run_destination_job(lines, airports, output_dir, DENVER, REPORT_DATE)
