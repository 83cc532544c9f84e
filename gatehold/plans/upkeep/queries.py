"""Maintenance queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.operators.filters import in_year
from gatehold.plans.defaults import REPORT_YEAR
from gatehold.plans.upkeep import airports, corrections, records
from gatehold.schema import FLIGHT_KEY
from gatehold.session import scratch_path
from gatehold.sources.files import glob_escape
from gatehold.sources.sinks import store
from gatehold.sources.tables import SCHEMAS, read_table


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into a stored table and read back each flight's correctable columns."""
    table = corrections.CorrectedFlights(spark, scratch_path(spark, "corrected"))
    table.create(read_table(spark, data_dir, "flights"))
    table.merge(read_table(spark, data_dir, "flight_corrections"))
    return table.read().select(*FLIGHT_KEY, *corrections.CORRECTABLE_COLUMNS, "outcome")


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each corrected flight with its validity period."""
    history = corrections.correction_history(
        read_table(spark, data_dir, "flight_corrections")
    )
    return store(history, scratch_path(spark, "correction-history"))


def dedupe_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated flights table and return the flights that had duplicates."""
    output_dir = scratch_path(spark, "deduped")
    return records.dedupe_records(
        read_table(spark, data_dir, "flights"),
        f"{output_dir}/flights",
        f"{output_dir}/quarantine",
    )


def republish_months(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish flights without late-arriving records, backfill those for one year, and return monthly totals."""
    flights = read_table(spark, data_dir, "flights")
    table_path = scratch_path(spark, "months")
    records.publish_months(flights.filter(~records.is_late_load()), table_path)
    records.republish_months(in_year(flights, year), table_path)
    return records.month_inventory(
        spark.read.schema(SCHEMAS["flights"]).parquet(glob_escape(table_path))
    )


def flight_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's scheduled and actual times as UTC timestamps."""
    flights = read_table(spark, data_dir, "flights")
    airport_versions = read_table(spark, data_dir, "airport_versions")
    return airports.flight_times_utc(flights, airport_versions)


def airport_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's three-letter codes with the date ranges in which they were used."""
    return airports.airport_code_history(read_table(spark, data_dir, "flights"))
