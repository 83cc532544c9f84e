"""Data coverage checks for airports, fields, rows and months."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import all_known, filter_complete_rows
from gatehold.plans.boxplots.routes import BOXPLOT_COLUMNS
from gatehold.plans.forecast.trend import FORECAST_COLUMNS
from gatehold.plans.profile.calendar_day import PROFILE_COLUMNS
from gatehold.schema import FIELDS, Field, FieldKind
from gatehold.sources.flight_csv import parse_flights

FIRST_YEAR, LAST_YEAR = 2009, 2019

_MONTH_FILE_PATTERN = r"_([0-9]{4})_(1[0-2]|[1-9])\.csv\z"

# Spark disables vectorised reads and code generation above 100 columns, so fields are counted in batches.
_FIELDS_PER_SCAN = 40


def airport_count(flights: DataFrame) -> DataFrame:
    """Return one row with the distinct counts of airports, origins and destinations."""
    return (
        flights.selectExpr(
            "stack(2, origin_id, true, dest_id, false) AS (airport_id, departs)"
        )
        .filter("airport_id IS NOT NULL")
        .groupBy("airport_id")
        .agg(*named(is_origin="bool_or(departs)", is_dest="bool_or(NOT departs)"))
        .agg(
            *named(
                n_airports="count(*)",
                n_origins="count_if(is_origin)",
                n_destinations="count_if(is_dest)",
            )
        )
    )


def analysis_row_coverage(flights: DataFrame) -> DataFrame:
    """Count, per year, the rows each analysis can use and the diverted flights that only the profile excludes."""
    boxplot_filter, forecast_filter, profile_filter = map(
        all_known, (BOXPLOT_COLUMNS, FORECAST_COLUMNS, PROFILE_COLUMNS)
    )
    return flights.groupBy(flight_year()).agg(
        *named(
            n_rows="count(*)",
            n_boxplot=f"count_if({boxplot_filter})",
            n_forecast=f"count_if({forecast_filter})",
            n_profile=f"count_if({profile_filter})",
            n_diverted_lost=f"count_if(diverted = 1 AND {boxplot_filter} AND NOT ({profile_filter}))",
        )
    )


def _count_populated_fields(flights: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    counts = (
        f"'{name}', "
        + (f"count_if({name} != '')" if kind is FieldKind.TEXT else f"count({name})")
        for _, name, kind in fields
    )
    return flights.groupBy(flight_year()).agg(
        *named(n_rows="count(*)", filled=f"map({', '.join(counts)})")
    )


def column_fill_by_year(flights: DataFrame) -> DataFrame:
    """Compute the missing value count (null or empty string) and fill rate per year and source field."""
    batches = (
        FIELDS[start : start + _FIELDS_PER_SCAN]
        for start in range(0, len(FIELDS), _FIELDS_PER_SCAN)
    )
    return (
        reduce(
            DataFrame.union,
            (_count_populated_fields(flights, fields) for fields in batches),
        )
        .selectExpr(
            "flight_year", "n_rows", "explode(filled) AS (column_name, n_filled)"
        )
        .selectExpr(
            "flight_year",
            "column_name",
            "n_rows",
            "n_rows - n_filled AS n_missing",
            "n_filled / n_rows AS fill_share",
        )
    )


def monthly_file_coverage(
    lines: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count files, data lines, out-of-month or undated lines, and missing dates per expected or observed month."""
    year, month = (
        f"try_cast(regexp_extract(file_path, r'{_MONTH_FILE_PATTERN}', {group}) AS int)"
        for group in (1, 2)
    )
    per_file_and_date = (
        parse_flights(
            lines,
            ["flight_date"],
            keep=["file_path", "line_no != 1 AND line_text != '' AS is_record"],
        )
        .groupBy("file_path", "flight_date")
        .agg(*named(n="count_if(is_record)"))
        .selectExpr("*", f"{year} AS file_year", f"{month} AS file_month")
        .filter("file_year IS NOT NULL")
    )
    expected_months = lines.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    ).selectExpr(
        "int(id) AS file_year", "explode(sequence(1, 12)) AS file_month", "0L AS n"
    )
    in_file_month = (
        "n > 0 AND year(flight_date) = file_year AND month(flight_date) = file_month"
    )
    return (
        per_file_and_date.unionByName(expected_months, allowMissingColumns=True)
        .withColumn(
            "own_date", F.expr(f"CASE WHEN {in_file_month} THEN flight_date END")
        )
        .groupBy("file_year", "file_month")
        .agg(
            *named(
                n_files="count(DISTINCT file_path)",
                n_lines="sum(n)",
                n_stray="sum(if(own_date IS NULL, n, 0))",
                n_missing_dates="day(last_day(make_date(file_year, file_month, 1))) - count(DISTINCT own_date)",
            )
        )
    )


def airport_lookup_gaps(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """List every airport in the flights or lookup, flagging those a join to the lookup would drop or duplicate."""
    endpoints = flights.selectExpr(
        "stack(2, origin_id, true, dest_id, false) AS (airport_id, departs)"
    )
    traffic = (
        filter_complete_rows(endpoints, ["airport_id"])
        .groupBy("airport_id")
        .agg(
            *named(n_departures="count_if(departs)", n_arrivals="count_if(NOT departs)")
        )
    )
    name_counts = (
        filter_complete_rows(airports, ["airport_id"])
        .groupBy("airport_id")
        .agg(
            *named(
                n_named_rows="count(airport_name)",
                n_names="count(DISTINCT airport_name)",
            )
        )
    )
    status = """CASE WHEN n_departures + n_arrivals = 0 THEN 'unused'
                     WHEN n_named_rows = 0 THEN 'unnamed'
                     WHEN n_named_rows > 1 THEN 'repeated'
                     ELSE 'ok' END"""
    return (
        traffic.join(name_counts, "airport_id", "full")
        .fillna(0)
        .withColumn("status", F.expr(status))
    )
