"""Next-day forecast of mean departure delay: a timetable baseline adjusted by recent residuals."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gatehold.functions.measures import named, sum_columns
from gatehold.operators.filters import before_year, filter_complete_rows, in_year
from gatehold.operators.lineage import checkpoint
from gatehold.plans.defaults import FORECAST_YEAR
from gatehold.plans.prediction.timetable import with_expected_delay

# Lookback window lengths, in days, for the lagged residual features.
LOOKBACK_DAYS = (1, 7)

# Shrink mean residuals with this many zero-residual pseudo-flights, so a single late flight cannot dominate.
_PRIOR_FLIGHTS = 20


def _lagged_residuals(daily: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Compute the shrunk mean residual over the previous ``n`` days as ``<prefix>_<n>``, per group and date."""
    mean_exprs = {
        f"{prefix}_{n}": f"sum(if(lag <= {n}, excess, 0)) / (sum(if(lag <= {n}, n_flights, 0)) + {_PRIOR_FLIGHTS})"
        for n in LOOKBACK_DAYS
    }
    return (
        daily.groupBy(*keys, "flight_date")
        .agg(*sum_columns("excess", "n_flights"))
        .selectExpr("*", f"explode(sequence(1, {max(LOOKBACK_DAYS)})) AS lag")
        .groupBy(*keys, *named(flight_date="date_add(flight_date, lag)"))
        .agg(*named(**mean_exprs))
    )


def _fit_residual_weights(daily: DataFrame, features: Sequence[str]) -> list[float]:
    """Regress the daily residual on ``features`` by least squares, weighted by flight count."""
    products = (
        f"sum(n_flights * {a} * ({b}))"
        for a in features
        for b in [*features, "actual_delay - usual_delay"]
    )
    sums = np.nan_to_num(np.array(daily.selectExpr(*products).first(), float)).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0].tolist()


def next_day_delays(flights: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return each airport's one-day-ahead ``predicted_delay`` and actual mean delay for every date in ``year``.

    Both the baseline and the residual model are trained on earlier years. For the target date, only the
    timetable is used, including flights that never departed.
    """
    scheduled = before_year(filter_complete_rows(flights, ["origin_id"]), year + 1)
    aggs = named(
        n_flights="count(delay)",
        actual_delay="avg(delay)",
        usual_delay="avg(expected_delay)",
        excess="sum(delay - expected_delay)",
    )
    scored = with_expected_delay(scheduled, flights, year)
    daily = checkpoint(
        scored.groupBy(*named(origin_id="airport"), "flight_date")
        .agg(*aggs)
        .filter("n_flights > 0")
    )
    features = [
        f"{prefix}_{n_days}"
        for prefix in ("airport", "network")
        for n_days in LOOKBACK_DAYS
    ]
    daily = checkpoint(
        daily.join(
            _lagged_residuals(daily, ["origin_id"], "airport"),
            ["origin_id", "flight_date"],
            "left",
        )
        .join(_lagged_residuals(daily, [], "network"), "flight_date", "left")
        .fillna(0, features)
    )
    weights = _fit_residual_weights(before_year(daily, year), features)
    adjustment_expr = " + ".join(
        f"{weight!r}D * {feature}" for weight, feature in zip(weights, features)
    )
    prediction_expr = (
        f"greatest(usual_delay + {adjustment_expr}, 0D) AS predicted_delay"
    )
    return in_year(daily, year).selectExpr(
        "origin_id", "flight_date", "n_flights", "actual_delay", prediction_expr
    )
