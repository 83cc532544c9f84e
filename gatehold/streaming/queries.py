"""Streaming queries that process all available input in a data directory and return the result."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.session import scratch_path
from gatehold.streaming.corrections import CorrectionMatch, LatestCorrections
from gatehold.streaming.departures import DelayBursts, DepartureWindows, OutlierAlerts
from gatehold.streaming.forecasts import ForecastRefresh
from gatehold.streaming.loads import ArchiveIngest, DailyTotals


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming archives into the flight table and return its monthly totals."""
    return ArchiveIngest(spark, scratch_path(spark, "archive-stream")).follow(data_dir)


def stream_csv_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily delay totals per airport from incoming CSV lines."""
    return DailyTotals(spark, scratch_path(spark, "daily-totals")).follow(data_dir)


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts per airport and calendar day, refreshed as records arrive."""
    return ForecastRefresh(spark, scratch_path(spark, "forecast-refresh")).follow(
        data_dir
    )


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each corrected flight."""
    return LatestCorrections(spark, scratch_path(spark, "latest-corrections")).follow(
        data_dir
    )


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to the corrections issued for them within 30 days after loading."""
    return CorrectionMatch(spark, scratch_path(spark, "correction-match")).follow(
        data_dir
    )


def stream_departure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per airport over three-hour sliding windows of scheduled departure time."""
    return DepartureWindows(spark, scratch_path(spark, "departure-windows")).follow(
        data_dir
    )


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of late departures using a one-hour session gap."""
    return DelayBursts(spark, scratch_path(spark, "delay-bursts")).follow(data_dir)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each recent record whose delay is an outlier relative to its airport's history."""
    return OutlierAlerts(spark, scratch_path(spark, "outlier-alerts")).follow(data_dir)
