"""Airport delay rankings, nearby alternatives and name search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.geo import (
    great_circle_miles,
    spatial_grid_cell,
    neighbouring_cells,
)
from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.ranking import first_per_group, number_rows
from gatehold.plans.profile.calendar_day import PROFILE_COLUMNS

_DELAYED_SHARE = "count_if(dep_delay_minutes > 0) / count(*)"

# Names are indexed by character n-grams of these lengths; a search uses the longest that fits in its text.
_FRAGMENT_LENGTHS = (8, 3, 1)


def least_delay_airports(
    flights: DataFrame, k: int | None = None, min_flights: int = 1
) -> DataFrame:
    """Rank airports from 1 by ascending departure delay rate, optionally keeping only the top ``k``."""
    delay_rates = (
        filter_complete_rows(flights, PROFILE_COLUMNS)
        .groupBy("origin_id")
        .agg(*named(n_flights="count(*)", delay_probability=_DELAYED_SHARE))
        .filter(f"n_flights >= {min_flights:d}")
    )
    ranked = number_rows(
        delay_rates, ["delay_probability", "origin_id"], "airport_rank"
    ).selectExpr(
        "origin_id",
        "int(airport_rank) AS airport_rank",
        "n_flights",
        "delay_probability",
    )
    return ranked if k is None else ranked.filter(f"airport_rank <= {k:d}")


def latest_airport_coordinates(versions: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each airport."""
    valid_versions = versions.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    latest_versions = first_per_group(
        valid_versions, ["airport_id"], [F.desc("valid_from"), F.desc("airport_seq_id")]
    )
    return latest_versions.select("airport_id", "latitude", "longitude")


def nearby_better_airports(
    flights: DataFrame, versions: DataFrame, max_miles: float = 100.0
) -> DataFrame:
    """For each airport, find alternatives within ``max_miles`` that have a lower departure delay rate.

    Only airports in the same or adjacent grid cells are compared.
    """
    delay_rates = (
        filter_complete_rows(flights, ["origin_id", "dep_delay_minutes"])
        .groupBy(*named(airport_id="origin_id"))
        .agg(*named(share=_DELAYED_SHARE))
    )
    geo_df = delay_rates.join(latest_airport_coordinates(versions), "airport_id")
    geo_df = geo_df.select(
        spatial_grid_cell("latitude", "longitude", max_miles).alias("cell"),
        F.struct("*").alias("here"),
    )
    candidates = geo_df.select(
        F.explode(neighbouring_cells("cell")).alias("cell"),
        F.col("here").alias("other"),
    )
    miles = great_circle_miles(
        "here.latitude", "here.longitude", "other.latitude", "other.longitude"
    )
    return (
        geo_df.join(candidates, "cell")
        .withColumn("miles", miles)
        .filter((F.col("miles") <= max_miles) & F.expr("other.share < here.share"))
        .selectExpr(
            "here.airport_id AS origin_id",
            "other.airport_id AS alternative_id",
            "miles",
            "here.share AS origin_share",
            "other.share AS alternative_share",
        )
    )


def match_airports_by_name(search_terms: DataFrame, airports: DataFrame) -> DataFrame:
    """Return distinct (``text``, ``airport_id``) pairs where the lower-case text is a substring of the name.

    A matching name must contain the text's first n-gram. That turns the search into an equi-join,
    whose candidates are then checked against the full text.
    """
    ngram_exprs = (
        f"transform(sequence(1, greatest(length(name) - {n} + 1, 1)), i -> substr(name, i, {n}))"
        for n in _FRAGMENT_LENGTHS
    )
    ngram_index = (
        filter_complete_rows(airports, ["airport_id", "airport_name"])
        .selectExpr("airport_id", "lower(airport_name) AS name")
        .withColumn(
            "fragment",
            F.expr(f"explode(array_distinct(concat({', '.join(ngram_exprs)})))"),
        )
    )
    prefix_cases = " ".join(
        f"WHEN length(text) >= {n} THEN left(text, {n})" for n in _FRAGMENT_LENGTHS
    )
    return (
        search_terms.withColumn("fragment", F.expr(f"CASE {prefix_cases} END"))
        .join(ngram_index, "fragment")
        .filter("contains(name, text)")
        .select("text", "airport_id")
        .distinct()
    )


def with_airports(
    requests: DataFrame, airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Add the number of airports matching ``place_text`` (``n_matches``) and the busiest match (``airport_id``)."""
    searches = requests.withColumn("text", F.expr("lower(trim(place_text))"))
    departure_counts = flights.groupBy(*named(airport_id="origin_id")).agg(
        *named(n_departures="count(*)")
    )
    matches = (
        match_airports_by_name(searches.select("text").distinct(), airports)
        .join(departure_counts, "airport_id", "left")
        .groupBy("text")
        .agg(
            *named(
                n_matches="count(*)",
                airport_id="min(struct(-coalesce(n_departures, 0), airport_id)).airport_id",
            )
        )
    )
    return (
        searches.join(broadcast_if_small(matches), "text", "left")
        .fillna(0, ["n_matches"])
        .drop("text")
    )


def search_airports(
    requests: DataFrame, airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return each request's airport match count and the matching airport with the most departures."""
    return with_airports(requests, airports, flights).select(
        "request_id", "n_matches", "airport_id"
    )
