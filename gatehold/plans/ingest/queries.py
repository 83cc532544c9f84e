"""Ingestion queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.ingest import archive_load, csv_load
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def load_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records into a typed table and return every record's status and main fields."""
    output_dir = scratch_path(spark, "csv-load")
    lines = read_table(spark, data_dir, "flight_lines")
    return csv_load.load_lines(
        lines, f"{output_dir}/flights", f"{output_dir}/quarantine", trust_layout=True
    )


def ingest_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded archives into a typed table and return each archive's load status."""
    archives = read_table(spark, data_dir, "flight_archives")
    return archive_load.ingest_archives(archives, scratch_path(spark, "archives")).drop(
        "file_name", "digest"
    )


def archives_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar-day profile of the flights in the downloaded archives."""
    archives = read_table(spark, data_dir, "flight_archives")
    return archive_load.archives_to_profile(archives, scratch_path(spark, "archives"))
