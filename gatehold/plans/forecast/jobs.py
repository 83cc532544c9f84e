"""Forecast jobs that write their results to storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.functions.dates import window_days
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint, spread, stage
from gatehold.plans.advice.airports import with_airports
from gatehold.plans.defaults import FORECAST_TIME, FORECAST_YEAR
from gatehold.plans.forecast.days import (
    forecast_days,
    forecast_delay,
    forecast_report,
    union_variants,
)
from gatehold.plans.forecast.trend import (
    FORECAST_COLUMNS,
    MODEL_KEY,
    fit_trend,
    predict,
    training_points,
)
from gatehold.sources.batches import AppendTable
from gatehold.sources.files import glob_escape
from gatehold.sources.flight_csv import (
    prefilter_lines_by_airports,
    read_flights,
    parse_flights,
)
from gatehold.sources.lookups import read_airports
from gatehold.sources.sinks import (
    write_partitioned_parquet,
    write_single_file,
    write_table,
    write_text,
)

# Output subdirectory for each variant of a single-day job, under that day's directory.
_DAY_RUN_FOLDERS = {"all": "withZerosStats", "delayed": "withoutZerosStats"}

_REQUEST_SCHEMA = "origin string, month_day string, forecast_year int"

_FORECASTS_DIR = "forecasts"
_FORECAST_PARTITION_COLUMNS = ("month_day", "variant")
_FORECAST_SCHEMA = "origin_id bigint, n_points bigint, predicted_delay double, month_day string, variant string"


def run_day_job(
    lines: DataFrame,
    day: str,
    output_dir: str,
    origin: int,
    year: int = FORECAST_YEAR,
    replace: bool = False,
) -> DataFrame:
    """Forecast one airport and day from CSV lines and write to ``output_dir/<MM-DD>/<variant directory>``.

    Each directory has one part file with two lines, the day and the prediction. The output is empty if the
    variant has no training points.
    """
    flights = parse_flights(
        prefilter_lines_by_airports(lines, origin), FORECAST_COLUMNS
    )
    forecasts = checkpoint(forecast_delay(flights, origin, day, year))
    output_text = F.concat_ws(
        "\n", "month_day", F.col("predicted_delay").cast("string")
    )
    for variant, variant_dir in _DAY_RUN_FOLDERS.items():
        variant_df = forecasts.filter(F.col("variant") == variant)
        write_single_file(
            variant_df,
            output_text,
            f"{output_dir}/{day}",
            variant_dir,
            ["month_day"],
            replace,
        )
    return forecasts


def read_day_runs(spark: SparkSession, output_dir: str, origin: int) -> DataFrame:
    """Read an airport's single-day job output from ``output_dir``, parsing each day from the file path."""

    def read_predictions(variant_dir: str) -> DataFrame:
        part_files = spark.read.text(
            f"{glob_escape(output_dir)}/*/{variant_dir}", wholetext=True
        )
        return part_files.selectExpr(
            f"{origin:d}L AS origin_id",
            "split_part(_metadata.file_path, '/', -3) AS month_day",
            "double(split_part(value, chr(10), 2)) AS predicted_delay",
        )

    return union_variants(
        **{
            variant: read_predictions(variant_dir)
            for variant, variant_dir in _DAY_RUN_FOLDERS.items()
        }
    )


def write_forecasts(
    forecasts: DataFrame, output_dir: str, replace: bool = False
) -> None:
    """Write forecasts to ``output_dir/forecasts`` as Parquet, partitioned by day and variant."""
    write_partitioned_parquet(
        spread(forecasts, _FORECAST_PARTITION_COLUMNS),
        output_dir,
        _FORECASTS_DIR,
        _FORECAST_PARTITION_COLUMNS,
        replace,
    )


def read_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all saved forecasts, with the day and variant partition columns as strings."""
    return spark.read.schema(_FORECAST_SCHEMA).parquet(
        f"{glob_escape(output_dir)}/{_FORECASTS_DIR}"
    )


def run_day_list_job(
    flights: DataFrame,
    days: DataFrame,
    output_dir: str,
    year: int = FORECAST_YEAR,
    resume: bool = False,
) -> DataFrame:
    """Write and return both forecast variants for each listed day, skipping days with no training points.

    Each run records its airports, days and year, commits its forecasts as one batch, and only then overwrites
    the day-partitioned output. With ``resume``, the previous run continues from the step where it stopped if
    its request was identical; otherwise a new run starts.
    """
    requests_table = AppendTable(
        flights.sparkSession, f"{output_dir}/launches/days", _REQUEST_SCHEMA
    )
    forecasts_table = AppendTable(
        flights.sparkSession, f"{output_dir}/launches/computed", _FORECAST_SCHEMA
    )
    origin_expr = (
        "coalesce(string(origin_id), '')" if "origin_id" in days.columns else "'all'"
    )
    request = days.selectExpr(
        f"{origin_expr} AS origin", "month_day", f"{year:d} AS forecast_year"
    ).distinct()
    batch_id = requests_table.next_batch()
    if resume and batch_id:
        previous_request = requests_table.read_batch(batch_id - 1)
        if (
            previous_request.subtract(request)
            .union(request.subtract(previous_request))
            .isEmpty()
        ):
            batch_id -= 1
    requests_table.append(request, batch_id)
    if batch_id not in forecasts_table.batches():
        forecasts_table.append(forecast_days(flights, days, year), batch_id)
    write_forecasts(forecasts_table.read_batch(batch_id), output_dir, replace=True)
    return forecasts_table.read_batch(batch_id)


def run_named_airport_job(
    requests: DataFrame,
    csv_dir: str,
    lookup_path: str,
    output_dir: str,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Forecast every day in each request's window for the airport matching its ``place_text``.

    Flights are read from the CSV files (with headers) in ``csv_dir`` and airport names from ``lookup_path``.
    Results are written to ``output_dir/report`` as sorted ``request,day,variant,airport,points,prediction`` lines.
    """
    spark = requests.sparkSession
    flights = stage(read_flights(spark, csv_dir, FORECAST_COLUMNS))
    resolved = with_airports(
        requests, read_airports(spark, lookup_path), flights
    ).filter("airport_id IS NOT NULL")
    windows = checkpoint(
        resolved.selectExpr(
            "request_id", "airport_id AS origin_id", "start_day", "end_day"
        )
    )
    days = windows.select(
        "request_id",
        "origin_id",
        F.explode(window_days("start_day", "end_day")).alias("month_day"),
    )
    forecasts = days.join(
        broadcast_if_small(forecast_days(flights, days, year)), list(MODEL_KEY)
    ).selectExpr(
        "request_id",
        "month_day",
        "variant",
        "origin_id AS airport_id",
        "n_points",
        "predicted_delay",
    )
    write_text(
        forecasts.orderBy("request_id", "month_day", "variant"),
        F.to_csv(F.struct("*")),
        output_dir,
        "report",
    )
    return forecasts


def run_report_job(forecasts: DataFrame, output_dir: str) -> DataFrame:
    """Combine saved forecasts into a single file of ``day,airport,all,delayed`` lines in ``output_dir/report``.

    Any previous report is overwritten. The file has at most 366 lines per airport, regardless of flight volume.
    """
    report = checkpoint(forecast_report(forecasts))
    line = F.to_csv(
        F.struct("month_day", "origin_id", "predicted_all", "predicted_delayed")
    )
    write_single_file(
        report, line, output_dir, "report", ["month_day", "origin_id"], replace=True
    )
    return report


def export_training_points(
    flights: DataFrame, output_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Write each training point to ``output_dir/points`` as a ``(y,[x])`` line and return the points."""
    points = training_points(flights, year, keep=["record_id"])
    write_text(
        points,
        F.expr("concat('(', string(y), ',[', string(x), '])')"),
        output_dir,
        "points",
    )
    return points.selectExpr("*", "y > 0 AS is_delayed")


def save_models(
    flights: DataFrame, path: str, held_out_year: int = FORECAST_YEAR
) -> None:
    """Fit a model per airport, calendar day and variant, and save the models as a table."""
    write_table(fit_trend(training_points(flights, held_out_year)), path)


def predict_from_saved_models(
    spark: SparkSession, path: str, year: int = FORECAST_YEAR, hhmm: int = FORECAST_TIME
) -> DataFrame:
    """Load saved models and predict the delay for a departure at ``hhmm`` in ``year``."""
    return predict(spark.read.parquet(glob_escape(path)), year, hhmm)
