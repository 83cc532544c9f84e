"""Streaming jobs for flight records: sliding windows, bursts of late departures and outlier alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehold.functions.clock import moment, minutes_to_date, format_minutes_as_datetime
from gatehold.functions.measures import named, sum_columns
from gatehold.operators.filters import (
    before_year,
    filter_delayed,
    filter_known_departures,
    since_year,
    filter_valid_schedule,
)
from gatehold.operators.quantiles import quartiles, value_counts
from gatehold.plans.defaults import FORECAST_YEAR
from gatehold.schema import LATE_MINUTES
from gatehold.sources.batches import AppendTable, MergeTable
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS, month_partition_exprs
from gatehold.sources.tables import read_table
from gatehold.streaming.job import StreamJob

WINDOW_HOURS = 3
BURST_GAP_MINUTES = 60

_DEPARTURE_SCHEMA = (
    "record_id bigint, origin_id bigint, flight_date date, dep_delay_minutes int"
)
_WINDOW_SCHEMA = "origin_id bigint, window_date date, window_hour int, n_flights bigint, n_delayed bigint, minutes bigint"
_SESSION_SCHEMA = "origin_id bigint, month_start date, first bigint, last bigint, n_flights bigint, delay_minutes bigint"


def _select_scheduled_departures(flights: DataFrame) -> DataFrame:
    scheduled = filter_valid_schedule(filter_known_departures(flights))
    return scheduled.select(
        "record_id", "origin_id", "flight_date", "dep_delay_minutes", moment()
    )


class DepartureWindows(StreamJob):
    """Aggregate delays per airport over sliding windows of scheduled local time, starting on every hour."""

    def __init__(
        self, spark: SparkSession, path: str, window_hours: int = WINDOW_HOURS
    ):
        super().__init__(spark, path)
        self._hours = window_hours
        self._seen = AppendTable(
            spark,
            f"{path}/departures",
            f"{_DEPARTURE_SCHEMA}, moment bigint",
            MONTH_PARTITION_EXPRS,
        )
        self._windows = MergeTable(
            spark,
            f"{path}/windows",
            _WINDOW_SCHEMA,
            month_partition_exprs("window_date"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _select_scheduled_departures(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["origin_id", "window_date", "window_hour"]
        agg_exprs = {
            "n_flights": "count(*)",
            "n_delayed": "count_if(dep_delay_minutes > 0)",
            "minutes": "sum(dep_delay_minutes)",
        }
        batch_totals = (
            self._seen.append_unseen(batch_df, "record_id", batch_id)
            .rows.selectExpr("*", "floor(moment / 60) AS hour")
            .selectExpr(
                "*", f"explode(sequence(hour - {self._hours - 1}, hour)) AS start"
            )
            .groupBy("origin_id", "start")
            .agg(*named(**agg_exprs))
            .withColumns(
                {
                    "window_date": minutes_to_date("start * 60"),
                    "window_hour": F.expr("int(pmod(start, 24))"),
                }
            )
            .drop("start")
        )
        self._windows.merge(
            batch_totals,
            batch_id,
            lambda stored, new: stored.unionByName(new)
            .groupBy(*keys)
            .agg(*sum_columns(*agg_exprs)),
        )

    def result(self) -> DataFrame:
        return self._windows.read().selectExpr(
            "* EXCEPT (minutes)", "minutes / n_flights AS avg_delay"
        )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[Column | str], gap_minutes: int
) -> DataFrame:
    """Merge flight sessions (``first`` to ``last``) that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", F.col("first") - max_previous_end > gap_minutes)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(
            *named(first="min(first)", last="max(last)"),
            *sum_columns("n_flights", "delay_minutes"),
        )
        .drop("run")
    )


class DelayBursts(StreamJob):
    """Detect bursts of late departures at each airport using gap-based sessions.

    Sessions are stored per airport and month to spread hub airports across tasks, and merged across months on
    read. Single-flight sessions are stored too, so a late-arriving record can bridge two sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = BURST_GAP_MINUTES
    ):
        super().__init__(spark, path)
        self._gap = gap_minutes
        self._seen = AppendTable(
            spark,
            f"{path}/departures",
            f"{_DEPARTURE_SCHEMA}, moment bigint",
            MONTH_PARTITION_EXPRS,
        )
        self._runs = MergeTable(
            spark, f"{path}/runs", _SESSION_SCHEMA, month_partition_exprs("month_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _select_scheduled_departures(
            stream.filter(f"dep_delay_minutes >= {LATE_MINUTES}")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = (
            self._seen.append_unseen(batch_df, "record_id", batch_id)
            .rows.groupBy("origin_id", *named(first="moment"))
            .agg(*named(n_flights="count(*)", delay_minutes="sum(dep_delay_minutes)"))
            .withColumns(
                {
                    "last": F.col("first"),
                    "month_start": F.trunc(minutes_to_date("first"), "month"),
                }
            )
        )
        keys = ["origin_id", "month_start"]
        self._runs.merge(
            new_sessions,
            batch_id,
            lambda stored, new: merge_sessions(
                stored.unionByName(new), keys, self._gap
            ),
        )

    def result(self) -> DataFrame:
        bursts = merge_sessions(self._runs.read(), ["origin_id"], self._gap).filter(
            "n_flights > 1"
        )
        bounds = (
            format_minutes_as_datetime(bound).alias(f"{bound}_moment")
            for bound in ("first", "last")
        )
        return bursts.select("origin_id", *bounds, "n_flights", "delay_minutes")


class OutlierAlerts(StreamJob):
    """Emit one alert per record from ``year`` onwards whose delay exceeds its airport's upper IQR fence."""

    def __init__(self, spark: SparkSession, path: str, year: int = FORECAST_YEAR):
        super().__init__(spark, path)
        self._year = year
        self._fences = AppendTable(
            spark, f"{path}/fences", "origin_id bigint, upper_fence double"
        )
        self._alerts = AppendTable(
            spark,
            f"{path}/alerts",
            f"{_DEPARTURE_SCHEMA}, upper_fence double",
            MONTH_PARTITION_EXPRS,
        )

    def store_fences(self, history: DataFrame) -> None:
        """Store each airport's upper IQR fence from delayed flights before ``year``. Existing fences are kept."""
        counts = value_counts(
            filter_delayed(filter_known_departures(before_year(history, self._year))),
            ["origin_id"],
        )
        self._fences.append(quartiles(counts, ["origin_id"]), 0)

    def open_input(self, data_dir: str) -> DataFrame:
        """Store fences from the historical flights in ``data_dir``, then open the flights stream."""
        self.store_fences(read_table(self.spark, data_dir, "flights"))
        return super().open_input(data_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self._fences.batches():
            raise RuntimeError("store the fences before starting the stream")
        recent = since_year(stream, self._year).select(
            "record_id", "origin_id", "flight_date", "dep_delay_minutes"
        )
        return recent.join(self._fences.read(), "origin_id").filter(
            "dep_delay_minutes > upper_fence"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append_unseen(batch_df, "record_id", batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
