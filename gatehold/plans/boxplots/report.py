"""Jobs that compute box plots from CSV lines and write a single-file text report per variant."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.text import format_outliers
from gatehold.operators.lineage import checkpoint
from gatehold.operators.quantiles import BOX_MEASURES
from gatehold.plans.boxplots.destinations import TOP_DESTINATIONS, destination_boxplot
from gatehold.plans.boxplots.routes import BOXPLOT_COLUMNS, route_boxplot
from gatehold.schema import VARIANTS
from gatehold.sources.flight_csv import (
    prefilter_lines_by_airports,
    filter_lines_by_year,
    parse_flights,
)
from gatehold.sources.sinks import write_single_file

# Report line format, and placeholder measures for groups with no delays.
_LINE_FORMAT = "(%s,(%s,%s))"
_EMPTY_MEASURES_CSV = "0,0,0,0,0,0,0,0"


def report_line(label_column: str) -> Column:
    """Format a box plot as ``(label,(min,max,median,q1,q3,avg,count,fence,outliers))``."""
    measures = F.expr(
        f"if(n_flights = 0, '{_EMPTY_MEASURES_CSV}', concat_ws(',', {', '.join(BOX_MEASURES)}))"
    )
    return F.format_string(
        _LINE_FORMAT, F.col(label_column).cast("string"), measures, "outliers"
    )


def _write_reports(
    boxplots: DataFrame, label_column: str, output_dir: str, replace: bool
) -> DataFrame:
    boxplots = checkpoint(boxplots.withColumn("outliers", format_outliers("outliers")))
    for variant in VARIANTS:
        variant_df = boxplots.filter(F.col("variant") == variant)
        write_single_file(
            variant_df,
            report_line(label_column),
            output_dir,
            variant,
            [label_column],
            replace,
        )
    return boxplots


def run_route_job(
    lines: DataFrame,
    output_dir: str,
    origin: int,
    dest: int,
    year: int,
    replace: bool = False,
) -> DataFrame:
    """Write a route's daily box plots from one year's files to ``output_dir/all`` and ``output_dir/delayed``."""
    flights = parse_flights(
        prefilter_lines_by_airports(filter_lines_by_year(lines, year), origin, dest),
        BOXPLOT_COLUMNS,
    )
    return _write_reports(
        route_boxplot(flights, origin, dest), "flight_date", output_dir, replace
    )


def run_destination_job(
    lines: DataFrame,
    airports: DataFrame,
    output_dir: str,
    origin: int,
    date: dt.date,
    k: int = TOP_DESTINATIONS,
    replace: bool = False,
) -> DataFrame:
    """Write top-destination box plots for one airport and date to ``output_dir/all`` and ``output_dir/delayed``."""
    flights = parse_flights(
        prefilter_lines_by_airports(filter_lines_by_year(lines, date.year), origin),
        BOXPLOT_COLUMNS,
    )
    return _write_reports(
        destination_boxplot(flights, airports, origin, date, k),
        "airport_name",
        output_dir,
        replace,
    )
