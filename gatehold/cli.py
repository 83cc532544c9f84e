"""Command-line interface with one subcommand per job. Input and output paths are passed as arguments."""

import argparse
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.catalog import get_named_queries
from gatehold.plans import defaults
from gatehold.plans.advice.trips import advise_trips, create_single_request
from gatehold.plans.boxplots.destinations import TOP_DESTINATIONS
from gatehold.plans.boxplots.report import run_destination_job, run_route_job
from gatehold.plans.boxplots.routes import BOXPLOT_COLUMNS
from gatehold.plans.forecast import jobs as forecast_jobs
from gatehold.plans.forecast.trend import FORECAST_COLUMNS
from gatehold.plans.ingest.archive_load import (
    ArchiveStore,
    archives_to_profile,
    ingest_archives,
)
from gatehold.plans.ingest.csv_load import DamagedInputError, load_lines
from gatehold.plans.ingest.extract_load import load_extracts
from gatehold.plans.profile.calendar_day import PROFILE_COLUMNS
from gatehold.plans.profile.incremental import IncrementalProfile
from gatehold.plans.profile.report import run_profile_job
from gatehold.plans.quality.audit import audit_records
from gatehold.plans.upkeep import records
from gatehold.plans.upkeep.corrections import CorrectedFlights
from gatehold.session import build_session
from gatehold.sources.archives import read_archives
from gatehold.sources.flight_csv import (
    prefilter_lines_by_airports,
    read_lines,
    read_numbered_lines,
    stream_lines,
    parse_flights,
)
from gatehold.sources.headers import MissingFieldsError
from gatehold.sources.lookups import read_airports, read_days
from gatehold.sources.sinks import write_table
from gatehold.sources.tables import read_table
from gatehold.streaming.corrections import CorrectionMatch, LatestCorrections
from gatehold.streaming.departures import DelayBursts, DepartureWindows, OutlierAlerts
from gatehold.streaming.forecasts import ForecastRefresh
from gatehold.streaming.loads import ArchiveIngest, DailyTotalsFromFiles

_TABLE_STREAMS = {
    "forecasts": ForecastRefresh,
    "latest-corrections": LatestCorrections,
    "correction-match": CorrectionMatch,
    "windows": DepartureWindows,
    "bursts": DelayBursts,
    "alerts": OutlierAlerts,
}

_parser = argparse.ArgumentParser(
    prog="gatehold", description="Flight-delay analytics on Apache Spark."
)
_commands = _parser.add_subparsers(required=True, metavar="command")


def _argument(name: str, help_text: str, **options) -> tuple[str, dict]:
    return name, {
        "help": help_text + (" (default: %(default)s)" if "default" in options else ""),
        **options,
    }


def _command(*arg_specs: tuple[str, dict]) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand. It receives a SparkSession and the parsed arguments as keywords."""

    def register(handler: Callable) -> Callable:
        parser = _commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        parser.set_defaults(run=handler)
        for name, options in arg_specs:
            parser.add_argument(name, **options)
        return handler

    return register


def calendar_day(text: str) -> str:
    """Validate an ``MM-DD`` argument, allowing February 29."""
    return dt.date.fromisoformat(f"2000-{text}").strftime("%m-%d")


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show()


_CSV = _argument("csv", "folder or path pattern of headed monthly CSV files")
_LOOKUP = _argument("lookup", "headed CSV file of airport ids and names")
_ZIPS = _argument("zips", "folder of monthly ZIP archives")
_DATA = _argument("data", "folder of Parquet tables")
_STORE = _argument(
    "store", "folder of the job's tables; give the same one again to carry on"
)
_TABLE = _argument("table", "flight table to write")
_QUARANTINE = _argument("quarantine", "table to write for what is set aside")
_OUT = _argument("out", "folder under which the job's subfolders are written")
_ORIGIN = _argument("--origin", "origin airport id", type=int, default=defaults.DENVER)
_START = _argument("start", "first day as MM-DD", type=calendar_day)
_END = _argument(
    "end",
    "last day as MM-DD; before the first for a window over New Year",
    type=calendar_day,
)
_FORECAST_YEAR = _argument(
    "--year", "year to hold out and predict", type=int, default=defaults.FORECAST_YEAR
)
_REPLACE = _argument(
    "--replace", "replace earlier output instead of failing", action="store_true"
)
_EVERY = _argument(
    "--every", "keep running and look for input this often, such as '5 minutes'"
)


@_command(_ZIPS, _STORE)
def ingest(spark: SparkSession, zips: str, store: str) -> None:
    """Load ZIP archives into a typed flight table, each content once."""
    _show_counts(ingest_archives(read_archives(spark, zips), store), "status")


@_command(_ZIPS, _STORE)
def ingest_and_profile(spark: SparkSession, zips: str, store: str) -> None:
    """Load ZIP archives and save the calendar-day profile of all stored flights."""
    archives_to_profile(read_archives(spark, zips), store)


@_command(_argument("store", "folder that archives were loaded into"), _DATA)
def export_records(spark: SparkSession, store: str, data: str) -> None:
    """Write the loaded flights as the flights table of a data folder, for the named queries to run on."""
    records.export_records(
        ArchiveStore(spark, store).flights.read(), f"{data}/flights.parquet"
    )


@_command(
    _CSV,
    _TABLE,
    _QUARANTINE,
    _argument("--strict", "fail on any unreadable value", action="store_true"),
    _argument(
        "--trust-layout",
        "go on when a header has other field names",
        action="store_true",
    ),
)
def load_csv(
    spark: SparkSession,
    csv: str,
    table: str,
    quarantine: str,
    strict: bool,
    trust_layout: bool,
) -> None:
    """Load CSV files into a typed flight table and quarantine their damaged lines."""
    _show_counts(
        load_lines(
            read_numbered_lines(spark, csv), table, quarantine, strict, trust_layout
        ),
        "status",
    )


@_command(
    _CSV,
    _TABLE,
    _argument("listings", "folder for the tables of header names and of refused files"),
    _argument("--strict", "fail if any file lacks a needed field", action="store_true"),
)
def load_by_header(
    spark: SparkSession, csv: str, table: str, listings: str, strict: bool
) -> None:
    """Load CSV extracts with any choice and order of columns, refusing those that lack a needed field."""
    _show_counts(load_extracts(spark, csv, table, listings, strict), "status")


@_command(_CSV, _OUT)
def profile(spark: SparkSession, csv: str, out: str) -> None:
    """Write each airport's delays on each day of the year to out/profile, in place of the last report."""
    run_profile_job(read_lines(spark, csv, PROFILE_COLUMNS), out)


@_command(
    _CSV,
    _OUT,
    _ORIGIN,
    _argument("--dest", "destination airport id", type=int, default=defaults.CHICAGO),
    _argument(
        "--year", "year of the files to read", type=int, default=defaults.REPORT_YEAR
    ),
    _REPLACE,
)
def route_boxplot(
    spark: SparkSession,
    csv: str,
    out: str,
    origin: int,
    dest: int,
    year: int,
    replace: bool,
) -> None:
    """Write a year of daily box plots for one route to out/all and out/delayed."""
    run_route_job(
        read_lines(spark, csv, BOXPLOT_COLUMNS, year), out, origin, dest, year, replace
    )


@_command(
    _CSV,
    _LOOKUP,
    _OUT,
    _ORIGIN,
    _argument(
        "--date",
        "flight date",
        type=dt.date.fromisoformat,
        default=defaults.REPORT_DATE,
    ),
    _argument("--count", "number of destinations", type=int, default=TOP_DESTINATIONS),
    _REPLACE,
)
def destination_boxplot(
    spark: SparkSession,
    csv: str,
    lookup: str,
    out: str,
    origin: int,
    date: dt.date,
    count: int,
    replace: bool,
) -> None:
    """Write box plots of one airport's busiest destinations on one date to out/all and out/delayed."""
    lines_df = read_lines(spark, csv, BOXPLOT_COLUMNS, date.year)
    airports_df = read_airports(spark, lookup)
    run_destination_job(lines_df, airports_df, out, origin, date, count, replace)


@_command(
    _CSV,
    _argument("day", "day as MM-DD", type=calendar_day),
    _OUT,
    _ORIGIN,
    _FORECAST_YEAR,
    _REPLACE,
)
def forecast_day(
    spark: SparkSession,
    csv: str,
    day: str,
    out: str,
    origin: int,
    year: int,
    replace: bool,
) -> None:
    """Write one airport's predicted delay at noon on one day under out/MM-DD."""
    forecast_jobs.run_day_job(
        read_lines(spark, csv, FORECAST_COLUMNS), day, out, origin, year, replace
    )


@_command(
    _CSV,
    _OUT,
    _argument("days", "file of MM-DD days between white space"),
    _ORIGIN,
    _FORECAST_YEAR,
    _argument(
        "--resume",
        "complete a stopped launch instead of starting afresh",
        action="store_true",
    ),
)
def forecast_days(
    spark: SparkSession,
    csv: str,
    out: str,
    days: str,
    origin: int,
    year: int,
    resume: bool,
) -> None:
    """Save one airport's forecasts for a file of days to out/forecasts, in place of the last launch's."""
    flights_df = parse_flights(
        prefilter_lines_by_airports(read_lines(spark, csv, FORECAST_COLUMNS), origin),
        FORECAST_COLUMNS,
    )
    requested_days_df = read_days(spark, days).withColumn(
        "origin_id", F.lit(origin).cast("bigint")
    )
    forecast_jobs.run_day_list_job(flights_df, requested_days_df, out, year, resume)


@_command(
    _CSV,
    _LOOKUP,
    _OUT,
    _argument("airport", "part of the airport's name"),
    _START,
    _END,
    _FORECAST_YEAR,
)
def forecast_airport(
    spark: SparkSession,
    csv: str,
    lookup: str,
    out: str,
    airport: str,
    start: str,
    end: str,
    year: int,
) -> None:
    """Write both forecasts for every day of a window, at an airport given by name, to out/report."""
    request_df = create_single_request(spark, start, end, airport)
    if forecast_jobs.run_named_airport_job(
        request_df, csv, lookup, out, year
    ).isEmpty():
        _parser.exit(
            1, f"gatehold: no airport named '{airport}' has flights on those days\n"
        )


@_command(
    _DATA,
    _START,
    _END,
    _argument("--airport", "part of the airport's name; any airport if left out"),
    _argument("--carrier", "airline code; any airline if left out"),
)
def trip_advice(
    spark: SparkSession,
    data: str,
    start: str,
    end: str,
    airport: str | None,
    carrier: str | None,
) -> None:
    """Show the chance and main cause of delay in a window of days, and the best day and hour to fly."""
    airports_df = read_table(spark, data, "airport_lookup")
    flights_df = read_table(spark, data, "flights")
    request_df = create_single_request(spark, start, end, airport, carrier)
    advice = (
        advise_trips(request_df, airports_df, flights_df).drop("request_id").first()
    )
    if airport is not None and advice.airport_id is None:
        _parser.exit(1, f"gatehold: no airport is named '{airport}'\n")
    for name, value in advice.asDict().items():
        print(f"{name}: {'-' if value is None else value}")


@_command(
    _argument("saved", "output folder of forecast-days"),
    _OUT,
    _argument(
        "--day-runs-of",
        "read what forecast-day wrote for this airport instead",
        type=int,
        metavar="ORIGIN",
    ),
)
def forecast_report(
    spark: SparkSession, saved: str, out: str, day_runs_of: int | None
) -> None:
    """Gather saved forecasts into one file in out/report, in place of the last report."""
    if day_runs_of is None:
        forecasts_df = forecast_jobs.read_forecasts(spark, saved)
    else:
        forecasts_df = forecast_jobs.read_day_runs(spark, saved, day_runs_of)
    forecast_jobs.run_report_job(forecasts_df, out)


@_command(_DATA, _QUARANTINE)
def audit(spark: SparkSession, data: str, quarantine: str) -> None:
    """Quarantine the flight records that break a rule of the data dictionary."""
    _show_counts(
        audit_records(read_table(spark, data, "flights"), quarantine), "rule_name"
    )


@_command(_DATA, _TABLE, _QUARANTINE)
def dedupe(spark: SparkSession, data: str, table: str, quarantine: str) -> None:
    """Write a table with one record per flight."""
    records.dedupe_records(read_table(spark, data, "flights"), table, quarantine)


@_command(_DATA, _STORE)
def merge_corrections(spark: SparkSession, data: str, store: str) -> None:
    """Merge corrections into a stored flight table, which the first run makes from the flights."""
    table = CorrectedFlights(spark, store)
    table.create(read_table(spark, data, "flights"))
    table.merge(read_table(spark, data, "flight_corrections"))


@_command(
    _argument("data", "folder whose flights table holds whole re-issued months"), _TABLE
)
def republish(spark: SparkSession, data: str, table: str) -> None:
    """Put re-issued months in place of those in a table by year and month."""
    records.republish_months(read_table(spark, data, "flights"), table)


@_command(
    _argument("data", "folder whose flights table holds the new load only"),
    _STORE,
    _argument("load_no", "number of the load, higher than all before", type=int),
    _argument("--save", "table to write with the profile of all loads so far"),
)
def add_load(
    spark: SparkSession, data: str, store: str, load_no: int, save: str | None
) -> None:
    """Update the stored calendar-day profile from one new load of flights."""
    state = IncrementalProfile(spark, store)
    state.add_load(read_table(spark, data, "flights"), load_no)
    if save:
        write_table(state.profile(), save)


@_command(_ZIPS, _STORE, _EVERY)
def watch_archives(
    spark: SparkSession, zips: str, store: str, every: str | None
) -> None:
    """Load ZIP archives as they are downloaded."""
    if every:
        ArchiveIngest(spark, store).watch(zips, every).awaitTermination()
    else:
        ingest_archives(read_archives(spark, zips), store)


@_command(_CSV, _STORE, _EVERY)
def watch_csv(spark: SparkSession, csv: str, store: str, every: str | None) -> None:
    """Keep daily delay totals current as CSV files arrive."""
    DailyTotalsFromFiles(spark, store).start(
        stream_lines(spark, csv), every
    ).awaitTermination()


@_command(
    _argument("job", "what to keep current", choices=_TABLE_STREAMS),
    _DATA,
    _STORE,
    _EVERY,
)
def watch_tables(
    spark: SparkSession, job: str, data: str, store: str, every: str | None
) -> None:
    """Follow flight records or corrections as files are added to their tables."""
    _TABLE_STREAMS[job](spark, store).follow(data, every)


@_command(
    _argument(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="name",
    ),
    _DATA,
    _argument("table", "Parquet table to write", nargs="?"),
)
def query(spark: SparkSession, name: str, data: str, table: str | None) -> None:
    """Run a named query, and save its result or show the first rows."""
    result_df = get_named_queries()[name](spark, data)
    if table:
        write_table(result_df, table)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid or missing arguments print the usage message before Spark starts."""
    kwargs = vars(_parser.parse_args(argv))
    handler = kwargs.pop("run")
    try:
        handler(SparkSession.getActiveSession() or build_session(), **kwargs)
    except (
        AnalysisException,
        DamagedInputError,
        FileExistsError,
        FileNotFoundError,
        MissingFieldsError,
    ) as error:
        _parser.exit(1, f"gatehold: {error}\n")
