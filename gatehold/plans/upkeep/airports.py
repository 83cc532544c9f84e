"""Slowly changing airport attributes: UTC offsets and three-letter codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.clock import is_valid_hhmm, moment
from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows, deduplicate_records


def utc_offset_periods(versions: DataFrame) -> DataFrame:
    """Return each airport version's UTC offset with ``valid_from`` and ``valid_until`` (exclusive; null if latest)."""
    version_window = Window.partitionBy("airport_id").orderBy(
        "valid_from", "airport_seq_id"
    )
    valid_until = F.lead("valid_from").over(version_window).alias("valid_until")
    return versions.select(
        "airport_id", "valid_from", valid_until, "utc_offset_minutes"
    )


def flight_times_utc(flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Convert scheduled and actual departures and arrivals to UTC using the origin's offset on the flight date.

    Arrivals are derived from the departure time and durations, so the destination's offset is not needed.
    """
    required_columns = [
        "origin_id",
        "flight_date",
        "crs_dep_time",
        "dep_delay",
        "crs_elapsed_time",
        "arr_delay",
    ]
    join_condition = F.expr(
        "origin_id = airport_id AND flight_date >= valid_from AND (valid_until IS NULL OR flight_date < valid_until)"
    )
    epoch_minutes = {
        "sched_dep_utc": "start",
        "actual_dep_utc": "start + dep_delay",
        "sched_arr_utc": "start + crs_elapsed_time",
        "actual_arr_utc": "start + crs_elapsed_time + arr_delay",
    }
    timestamp_exprs = (
        f"timestamp_seconds(60 * ({sql})) AS {name}"
        for name, sql in epoch_minutes.items()
    )
    return (
        deduplicate_records(flights, required_columns)
        .join(utc_offset_periods(versions), join_condition, "left")
        .withColumn(
            "start", F.when(is_valid_hhmm(), moment() - F.col("utc_offset_minutes"))
        )
        .selectExpr("record_id", "utc_offset_minutes", *timestamp_exprs)
    )


def airport_code_history(flights: DataFrame) -> DataFrame:
    """Return the date ranges in which each airport used each code, flagging codes also used by another airport."""
    airport_codes = flights.selectExpr(
        "flight_date",
        "stack(2, origin_id, origin_code, dest_id, dest_code) AS (airport_id, airport_code)",
    )
    by_date = Window.partitionBy("airport_id").orderBy("flight_date")
    by_code = Window.partitionBy("airport_code")
    return (
        filter_complete_rows(airport_codes, airport_codes.columns)
        .distinct()
        .groupBy("airport_id", "flight_date")
        .agg(*named(airport_code="min(airport_code)"))
        .withColumn(
            "changed", F.col("airport_code") != F.lag("airport_code").over(by_date)
        )
        .withColumn("period", F.count_if("changed").over(by_date))
        .groupBy("airport_id", "period", "airport_code")
        .agg(
            *named(
                first_date="min(flight_date)",
                last_date="max(flight_date)",
                n_dates="count(*)",
            )
        )
        .withColumn(
            "is_shared",
            F.min("airport_id").over(by_code) != F.max("airport_id").over(by_code),
        )
        .selectExpr(
            "airport_id",
            "first_date",
            "last_date",
            "airport_code",
            "n_dates",
            "is_shared",
        )
    )
