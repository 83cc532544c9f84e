"""Forecast queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.defaults import DENVER, FORECAST_DAY
from gatehold.plans.forecast import days, evaluation, jobs, trend
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def day_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each run's day list and flag tokens that are not valid calendar days."""
    return days.tokenize_day_lists(read_table(spark, data_dir, "forecast_runs"))


def forecast_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all training points as text and return them."""
    return jobs.export_training_points(
        read_table(spark, data_dir, "flights"), scratch_path(spark, "points")
    )


def forecast_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the delay for the default airport and day, including on-time flights."""
    return days.forecast_delay(
        read_table(spark, data_dir, "flights"), DENVER, FORECAST_DAY, variants=["all"]
    )


def forecast_delay_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the delay for the default airport and day, training on delayed flights only."""
    flights = read_table(spark, data_dir, "flights")
    return days.forecast_delay(flights, DENVER, FORECAST_DAY, variants=["delayed"])


def forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both variants at every airport for each day requested by any run."""
    requested_days = days.explode_requested_days(
        read_table(spark, data_dir, "forecast_runs")
    ).select("month_day")
    return days.forecast_days(read_table(spark, data_dir, "flights"), requested_days)


def forecast_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save models for every airport and calendar day, then reload them and predict."""
    path = scratch_path(spark, "models")
    jobs.save_models(read_table(spark, data_dir, "flights"), path)
    return jobs.predict_from_saved_models(spark, path).drop("intercept")


def forecast_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport, calendar day and variant using least-squares regression with an intercept."""
    models = trend.fit_least_squares(
        trend.training_points(read_table(spark, data_dir, "flights"))
    )
    return trend.predict(models).withColumnRenamed("weight", "slope")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regression with a mean baseline per airport on the held-out year."""
    return evaluation.backtest(read_table(spark, data_dir, "flights"))


def forecast_step_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression's validation error for four step sizes."""
    return evaluation.search_step_sizes(read_table(spark, data_dir, "flights"))


def forecast_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both variants for the default airport and day from raw CSV lines and write them as text."""
    lines = read_table(spark, data_dir, "flight_lines")
    return jobs.run_day_job(
        lines, FORECAST_DAY, scratch_path(spark, "day-forecast"), DENVER
    )


def forecast_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default day's forecast job and combine its two text outputs into a report pivoted by variant."""
    output_dir = scratch_path(spark, "day-forecast")
    jobs.run_day_job(
        read_table(spark, data_dir, "flight_lines"), FORECAST_DAY, output_dir, DENVER
    )
    return jobs.run_report_job(
        jobs.read_day_runs(spark, output_dir, DENVER), output_dir
    )


def forecast_day_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both variants for each run's days. Runs requesting the same airport and day share one model fit."""
    requests = days.explode_requested_days(read_table(spark, data_dir, "forecast_runs"))
    forecasts = jobs.run_day_list_job(
        read_table(spark, data_dir, "flights"),
        requests,
        scratch_path(spark, "forecasts"),
    )
    results = requests.join(forecasts, list(trend.MODEL_KEY))
    return results.selectExpr(
        "run_id", "month_day", "variant", "origin_id", "n_points", "predicted_delay"
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested forecasts partitioned by day, then read them back into a report pivoted by variant."""
    requests = days.explode_requested_days(read_table(spark, data_dir, "forecast_runs"))
    path = scratch_path(spark, "forecasts")
    jobs.run_day_list_job(read_table(spark, data_dir, "flights"), requests, path)
    return jobs.run_report_job(
        jobs.read_forecasts(spark, path), scratch_path(spark, "forecast-report")
    )
