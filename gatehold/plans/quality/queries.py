"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.quality import audit, coverage
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def airport_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct airports that appear as an origin or destination."""
    return coverage.airport_count(read_table(spark, data_dir, "flights"))


def analysis_row_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per year that the profile, box plots and forecast can use."""
    return coverage.analysis_row_coverage(read_table(spark, data_dir, "flights"))


def column_fill_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly fill rate of each of the 109 fields."""
    return coverage.column_fill_by_year(read_table(spark, data_dir, "flights"))


def monthly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CSV files for missing months, missing dates and out-of-month records."""
    return coverage.monthly_file_coverage(read_table(spark, data_dir, "flight_lines"))


def airport_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the airports in the flight data with the airport name lookup."""
    flights = read_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airport_lookup")
    return coverage.airport_lookup_gaps(flights, airports)


def flight_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return their rule violations."""
    return audit.audit_records(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "audit")
    )
