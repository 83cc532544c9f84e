"""Next-year delay forecasts per airport. Estimates with little history are shrunk towards the national mean.

Both forecasts cover every airport seen up to the end of ``year``, train only on earlier years, and
return the actual values for ``year`` alongside the predictions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_month, flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import (
    DEPARTURE_COLUMNS,
    before_year,
    deduplicate_records,
    filter_known_departures,
)
from gatehold.operators.lineage import checkpoint_with_metrics
from gatehold.operators.ranking import number_rows
from gatehold.plans.defaults import FORECAST_YEAR

_MONTHS = range(1, 13)

# Prior strengths: the flight count at which an estimate is shrunk by half. The trend prior is in flights * years^2.
_LEVEL_PRIOR = 30
_SEASON_PRIOR = 200
_TREND_PRIOR = 20_000


def _records(flights: DataFrame, year: int) -> DataFrame:
    return deduplicate_records(
        before_year(filter_known_departures(flights), year + 1), DEPARTURE_COLUMNS
    )


def _estimate_prior_strength(
    n_airports: int, n: float, k: float, n_squared: float, k_squared_over_n: float
) -> float:
    """Estimate the strength, in flights, of a beta prior on the delay rate by the method of moments.

    The more the variance between airports exceeds sampling variance, the less weight the national rate gets.
    """
    if n_airports < 2 or not 0 < k < n:
        return float(_LEVEL_PRIOR)
    bernoulli_var = k / n * (1 - k / n)
    overdispersion = k_squared_over_n - k * k / n - (n_airports - 1) * bernoulli_var
    return (
        max(bernoulli_var * (n - n_squared / n) / overdispersion - 1, 1.0)
        if overdispersion > 0
        else float(n)
    )


def future_least_delay_airports(
    flights: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Rank airports by their predicted departure delay rate in ``year``, lowest first."""
    is_training = f"year(flight_date) < {year:d}"
    airport_counts, metrics = checkpoint_with_metrics(
        _records(flights, year)
        .groupBy("origin_id")
        .agg(
            *named(
                n=f"double(count_if({is_training}))",
                k=f"double(count_if({is_training} AND dep_delay_minutes > 0))",
                n_flights=f"count_if(NOT {is_training})",
                n_delayed=f"count_if(NOT {is_training} AND dep_delay_minutes > 0)",
            )
        ),
        n_airports="count_if(n > 0)",
        n="coalesce(sum(n), 0)",
        k="coalesce(sum(k), 0)",
        n_squared="sum(n * n)",
        k_squared_over_n="sum(try_divide(k * k, n))",
    )
    national_rate = (metrics["k"] + 1) / (metrics["n"] + 2)
    prior_strength = _estimate_prior_strength(**metrics)
    predictions = airport_counts.withColumn(
        "predicted",
        (F.col("k") + prior_strength * national_rate) / (F.col("n") + prior_strength),
    )
    return number_rows(
        predictions, ["predicted", "origin_id"], "airport_rank"
    ).selectExpr(
        "origin_id",
        "predicted AS predicted_probability",
        "int(airport_rank) AS airport_rank",
        "n_flights",
        "try_divide(n_delayed, n_flights) AS actual_probability",
    )


def _national_means(totals: dict[str, float]) -> list[float]:
    """Return the national mean delay for each calendar month, shrunk towards the overall mean."""
    monthly_totals = [
        (totals[f"minutes_{month}"] or 0, totals[f"n_{month}"] or 0)
        for month in _MONTHS
    ]
    overall_mean = sum(minutes for minutes, _ in monthly_totals) / max(
        sum(n for _, n in monthly_totals), 1
    )
    return [
        (minutes + _SEASON_PRIOR * overall_mean) / (n + _SEASON_PRIOR)
        for minutes, n in monthly_totals
    ]


def monthly_delay_outlook(flights: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predict each airport's mean departure delay for every month of ``year``.

    The baseline is the national mean for the month. Per-airport level, trend and seasonality terms
    are then fitted sequentially to the historical residuals.
    """
    monthly, totals = checkpoint_with_metrics(
        _records(flights, year)
        .groupBy("origin_id", flight_year(), flight_month())
        .agg(*named(n_flights="count(*)", mean="avg(dep_delay_minutes)"))
        .withColumn("n", F.expr(f"if(flight_year < {year:d}, n_flights, 0)")),
        **{f"n_{month}": f"sum(if(flight_month = {month}, n, 0))" for month in _MONTHS},
        **{
            f"minutes_{month}": f"sum(if(flight_month = {month}, n * mean, 0))"
            for month in _MONTHS
        },
    )
    national_mean = f"array({', '.join(f'{mean!r}D' for mean in _national_means(totals))})[flight_month - 1]"
    airport_window = Window.partitionBy("origin_id")

    def shrink_estimate(total: str, weight: str, prior: float):
        return F.expr(f"sum({total})").over(airport_window) / (
            F.expr(f"sum({weight})").over(airport_window) + prior
        )

    month_grid = monthly.select("origin_id").distinct()
    month_grid = month_grid.selectExpr(
        "*", f"{year:d} AS flight_year", "explode(sequence(1, 12)) AS flight_month"
    )
    seasonality = f"sum(n * (mean - fitted)) / (sum(n) + {_SEASON_PRIOR})"
    is_forecast_year = f"flight_year = {year:d}"
    return (
        monthly.unionByName(month_grid, allowMissingColumns=True)
        .fillna(0)
        .selectExpr(
            "*",
            f"mean - {national_mean} AS excess",
            f"flight_year - {year:d} + flight_month / 12 AS time",
        )
        .withColumn("level", shrink_estimate("n * excess", "n", _LEVEL_PRIOR))
        .withColumn("time", F.col("time") - shrink_estimate("n * time", "n", 1e-9))
        .withColumn(
            "trend",
            shrink_estimate("n * time * excess", "n * time * time", _TREND_PRIOR),
        )
        .withColumn("fitted", F.expr(f"{national_mean} + level + trend * time"))
        .groupBy("origin_id", "flight_month")
        .agg(
            *named(
                predicted_delay=f"greatest(max(CASE WHEN {is_forecast_year} THEN fitted END) + {seasonality}, 0D)",
                n_flights=f"sum(if({is_forecast_year}, n_flights, 0))",
                actual_delay=f"max(CASE WHEN {is_forecast_year} AND n_flights > 0 THEN mean END)",
            )
        )
    )
