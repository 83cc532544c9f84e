"""Travel-advice queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.advice import airports, best_time, expectations, routes, trips
from gatehold.sources.tables import read_table


def least_delay_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by departure delay rate, lowest first."""
    return airports.least_delay_airports(read_table(spark, data_dir, "flights"))


def nearby_better_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternative airports within 100 miles that have a lower departure delay rate."""
    flights = read_table(spark, data_dir, "flights")
    versions = read_table(spark, data_dir, "airport_versions")
    return airports.nearby_better_airports(flights, versions)


def airport_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's search text to the most likely airport."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("trip_requests", "airport_lookup", "flights")
    )
    return airports.search_airports(*tables)


def best_time_to_fly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best day and hour of the year for each airport and airline."""
    flights = read_table(spark, data_dir, "flights")
    return best_time.best_time_to_fly(flights, ["origin_id", "carrier"]).drop(
        "slot_rank"
    )


def best_time_by_airport(
    spark: SparkSession, data_dir: str, start: str = "12-15", end: str = "01-15"
) -> DataFrame:
    """Return each airport's best day and hour in a travel window, which defaults to the New Year period."""
    flights = read_table(spark, data_dir, "flights")
    return best_time.best_time_to_fly(flights, ["origin_id"], start, end).drop(
        "slot_rank"
    )


def best_time_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best (day, hour) slots per airline and month."""
    return best_time.best_time_by_carrier(read_table(spark, data_dir, "flights"))


def best_time_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best day and hour for each request's airport, airline and travel window."""
    requests = read_table(spark, data_dir, "trip_requests")
    flights = read_table(spark, data_dir, "flights")
    return best_time.answer_requests(requests, flights)


def trip_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay probability, main cause and best slot for each request's airport search, airline and window."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("trip_requests", "airport_lookup", "flights")
    )
    return trips.advise_trips(*tables)


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services that arrived late on more than half of their flights in a year."""
    return routes.chronically_late_flights(read_table(spark, data_dir, "flights"))


def best_carrier_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the lowest mean arrival delay on each route."""
    return routes.best_carrier_per_route(read_table(spark, data_dir, "flights"))


def city_market_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed airport pair for each pair of city markets."""
    return routes.city_market_routes(read_table(spark, data_dir, "flights"))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each airport's delay minutes by cause."""
    return expectations.delay_causes(read_table(spark, data_dir, "flights"))


def delay_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's departures by 15-minute delay band."""
    return expectations.delay_length_bands(read_table(spark, data_dir, "flights"))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly cancellation rate and counts by reason."""
    return expectations.cancellation_reasons(read_table(spark, data_dir, "flights"))
