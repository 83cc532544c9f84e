"""Route-network queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.network import paths, propagation
from gatehold.sources.tables import read_table


def route_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much departure delay carries over to arrival on each route of the airport graph."""
    return propagation.route_carryover(read_table(spark, data_dir, "flights"))


def propagation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by the delay they propagate through the network."""
    return propagation.propagation_rank(read_table(spark, data_dir, "flights"))


def propagation_rank_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by the delay they propagate within each carrier's network, per year."""
    return propagation.propagation_rank_by_carrier_year(
        read_table(spark, data_dir, "flights")
    )


def delay_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that propagate delay mostly among themselves."""
    return propagation.delay_communities(read_table(spark, data_dir, "flights"))


def daily_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clusters of airports connected by late flights on each date."""
    return paths.daily_delay_clusters(read_table(spark, data_dir, "flights"))


def delay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs for delay to propagate from one airport to another."""
    return paths.delay_reachability(read_table(spark, data_dir, "flights"))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest expected arrival delay between any two airports, over any number of legs."""
    return paths.least_delay_paths(read_table(spark, data_dir, "flights"))
