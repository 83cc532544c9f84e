"""Modelling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.prediction import next_day, outlook, seasons, timetable
from gatehold.session import scratch_path
from gatehold.sources.tables import read_table


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay minutes added by each airport, airline, month and hour, controlling for the other three."""
    return timetable.adjusted_effects(read_table(spark, data_dir, "flights"))


def flight_delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the departure delay probability of each flight in the held-out year."""
    flights = read_table(spark, data_dir, "flights")
    model_path = scratch_path(spark, "delay-model")
    timetable.save_delay_probability_model(flights, model_path)
    return timetable.delay_probabilities(flights, model_path)


def flight_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the departure delay of each flight in the held-out year."""
    return timetable.expected_delays(read_table(spark, data_dir, "flights"))


def flight_delay_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90th-percentile delay of each flight in the held-out year."""
    return timetable.delay_buffers(read_table(spark, data_dir, "flights"))


def main_cause_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each cause being the main one for delayed flights in the held-out year."""
    return timetable.main_cause_probabilities(read_table(spark, data_dir, "flights"))


def future_least_delay_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their predicted probability of delay in the held-out year."""
    return outlook.future_least_delay_airports(read_table(spark, data_dir, "flights"))


def monthly_delay_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each airport's mean delay for every month of the held-out year."""
    return outlook.monthly_delay_outlook(read_table(spark, data_dir, "flights"))


def next_day_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each airport's mean delay one day ahead for every date in the held-out year."""
    return next_day.next_day_delays(read_table(spark, data_dir, "flights"))


def airport_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five groups with similar seasonal delay patterns."""
    return seasons.season_clusters(read_table(spark, data_dir, "flights"))
