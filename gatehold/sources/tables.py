"""Readers for the Parquet tables in a data directory. Each is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.schema import record_schema
from gatehold.sources.files import glob_escape

SCHEMAS = {
    "flights": f"record_id bigint, {record_schema()}, loaded_at timestamp",
    "flight_lines": "file_path string, line_no bigint, line_text string",
    "flight_archives": "archive_id bigint, file_name string, fetched_at timestamp, zip_bytes binary",
    "flight_corrections": (
        "correction_id bigint, issued_at timestamp, withdrawn boolean, flight_date date, carrier string,"
        " flight_number bigint, origin_id bigint, dest_id bigint, dep_delay_minutes int, dep_del15 int,"
        " arr_delay_minutes int"
    ),
    "forecast_runs": "run_id bigint, origin_id bigint, days_text string",
    "trip_requests": (
        "request_id bigint, origin_id bigint, carrier string, start_day string, end_day string,"
        " place_text string"
    ),
    "airport_lookup": "airport_id bigint, airport_name string",
    "airport_versions": (
        "airport_seq_id bigint, airport_id bigint, valid_from date, latitude double, longitude double,"
        " utc_offset_minutes int"
    ),
}

STREAM_OPTIONS = {
    # Split larger backlogs into multiple micro-batches that commit independently.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, followed by any partition columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{glob_escape(data_dir)}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of existing and newly arriving files."""
    # The file source requires a directory or glob. Braces make the path a glob, so single-file tables work too.
    pattern = f"{glob_escape(data_dir)}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(pattern, recursiveFileLookup=True)
    )
