"""Incremental forecast updates from a stream of flight records."""

from pyspark.sql import DataFrame, SparkSession

from gatehold.plans.defaults import FORECAST_YEAR
from gatehold.plans.forecast.trend import (
    MODEL_KEY,
    run_gradient_descent,
    moments,
    predict,
    training_points,
)
from gatehold.sources.batches import MergeTable
from gatehold.streaming.job import StreamJob

_SCHEMA = "origin_id bigint, month_day string, n_points bigint, predicted_delay double"
_CALENDAR_MONTH_PARTITION_EXPRS = {"month": "int(left(month_day, 2))"}


class ForecastRefresh(StreamJob):
    """Refit the forecast for each airport and calendar day with new training points in a micro-batch.

    The state holds running means per group, so the result matches a full refit without rereading earlier points.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, year: int = FORECAST_YEAR):
        super().__init__(spark, path)
        self._year = year
        self._forecasts = MergeTable(
            spark, f"{path}/forecasts", _SCHEMA, _CALENDAR_MONTH_PARTITION_EXPRS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return training_points(stream, self._year).groupBy(*MODEL_KEY).agg(*moments())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._forecasts.upsert(
            predict(run_gradient_descent(batch_df), self._year), MODEL_KEY, batch_id
        )

    def result(self) -> DataFrame:
        return self._forecasts.read()
