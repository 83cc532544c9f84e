"""Top destinations per airport and their delay box plots, labeled with airport names."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import (
    filter_complete_rows,
    filter_by_origin,
    filter_by_date,
)
from gatehold.operators.quantiles import box_summary, value_counts
from gatehold.operators.ranking import top_per_group
from gatehold.plans.boxplots.routes import BOXPLOT_COLUMNS
from gatehold.schema import VARIANTS

TOP_DESTINATIONS = 50


def destination_counts(
    df: DataFrame, keys: Sequence[str], flights_per_row: str = "1"
) -> DataFrame:
    """Count flights per group and destination as ``n_flights``."""
    return df.groupBy(*keys, "dest_id").agg(*named(n_flights=f"sum({flights_per_row})"))


def rank_destinations(
    counts: DataFrame, keys: Sequence[str], k: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return each group's ``k`` busiest destinations with a zero-based ``dest_rank``, breaking ties by lowest ID."""
    ranked = top_per_group(
        counts, keys, [F.desc("n_flights"), "dest_id"], k, "dest_rank"
    )
    return ranked.withColumn("dest_rank", F.expr("dest_rank - 1"))


def filter_top_destinations(
    df: DataFrame, top_k: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose group keys and destination appear in ``top_k``."""
    # Use an inner join: Spark would push a semi join below the shared aggregation, computing it twice.
    return df.join(top_k.select(*keys, "dest_id"), [*keys, "dest_id"])


def with_airport_names(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``airport_name`` after ``dest_id``. IDs without a name are dropped; duplicate lookup IDs duplicate rows."""
    airport_names = filter_complete_rows(airports, ["airport_name"]).selectExpr(
        "airport_id AS dest_id", "airport_name"
    )
    columns = list(df.columns)
    columns.insert(columns.index("dest_id") + 1, "airport_name")
    return df.join(airport_names, "dest_id").selectExpr(*columns)


def top_destinations(flights: DataFrame, k: int = TOP_DESTINATIONS) -> DataFrame:
    """Return the ``k`` busiest destinations per airport and date, counting only flights with a non-null delay."""
    keys = ["origin_id", "flight_date"]
    return rank_destinations(
        destination_counts(filter_complete_rows(flights, BOXPLOT_COLUMNS), keys),
        keys,
        k,
    )


def _top_destination_boxplots(
    flights: DataFrame,
    airports: DataFrame,
    keys: Sequence[str],
    k: int,
    variants: Sequence[str],
) -> DataFrame:
    # Reuse the value counts for ranking so that flights are scanned and shuffled only once.
    counts = value_counts(
        filter_complete_rows(flights, [*BOXPLOT_COLUMNS, *keys]), [*keys, "dest_id"]
    )
    top_k = rank_destinations(destination_counts(counts, keys, "n"), keys, k)
    boxplots = box_summary(
        filter_top_destinations(counts, top_k, keys), [*keys, "dest_id"], variants
    )
    return with_airport_names(boxplots, airports)


def destination_boxplot(
    flights: DataFrame,
    airports: DataFrame,
    origin: int,
    date: dt.date,
    k: int = TOP_DESTINATIONS,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Compute box plots for the ``k`` busiest destinations of one airport on one date.

    Names are joined after the top-k filter, so a destination with no name is not replaced by the next busiest.
    """
    day_flights = filter_by_date(filter_by_origin(flights, origin), date)
    return _top_destination_boxplots(
        day_flights, airports, ["origin_id"], k, variants
    ).drop("origin_id", "n_outliers")


def yearly_destination_boxplots(
    flights: DataFrame, airports: DataFrame, k: int = TOP_DESTINATIONS
) -> DataFrame:
    """Compute box plots for the ``k`` busiest destinations per airport and year."""
    flights_with_year = flights.select(*BOXPLOT_COLUMNS, flight_year())
    return _top_destination_boxplots(
        flights_with_year, airports, ["origin_id", "flight_year"], k, VARIANTS
    ).drop("outliers")
