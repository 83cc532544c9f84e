"""Statistics on the airports where diverted flights land."""

from pyspark.sql import DataFrame

from gatehold.functions.measures import named, sum_columns
from gatehold.operators.filters import deduplicate_records
from gatehold.schema import DIVERSION_NUMBERS


def diversion_airports(flights: DataFrame) -> DataFrame:
    """Aggregate landings, ground time and flight outcomes by scheduled destination and diversion airport."""
    flight_cols = ["dest_id", "div_reached_dest", "div_arr_delay"]
    landing_cols = [
        f"div{n}_{suffix}"
        for n in DIVERSION_NUMBERS
        for suffix in ("airport_id", "total_gtime")
    ]
    return (
        deduplicate_records(
            flights.filter("diverted = 1 AND dest_id IS NOT NULL"),
            [*flight_cols, *landing_cols],
        )
        .selectExpr(
            "*",
            f"stack({len(DIVERSION_NUMBERS)}, {', '.join(landing_cols)}) AS (div_airport_id, minutes)",
        )
        .filter("div_airport_id IS NOT NULL")
        .groupBy("record_id", *flight_cols, "div_airport_id")
        .agg(*named(n_landings="count(*)", ground_minutes="sum(coalesce(minutes, 0))"))
        .groupBy("dest_id", "div_airport_id")
        .agg(
            *sum_columns("n_landings", "ground_minutes"),
            *named(
                n_flights="count(*)",
                n_reached="count_if(div_reached_dest = 1)",
                avg_final_delay="avg(CASE WHEN div_reached_dest = 1 THEN div_arr_delay END)",
            ),
        )
    )
