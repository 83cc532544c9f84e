"""Evaluation of the standard forecast model on held-out years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import before_year, in_year
from gatehold.operators.joins import broadcast_if_small
from gatehold.plans.defaults import FORECAST_YEAR
from gatehold.plans.forecast.trend import (
    MODEL_KEY,
    run_gradient_descent,
    labelled_points,
    moments,
)

STEP_SIZES = ("0.0001", "0.0003", "0.001", "0.003")


def backtest(flights: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Compute per-airport MAE and RMSE for the regression and a mean baseline on a held-out year."""
    is_train = f"flight_year != {year:d}"
    training_stats = (
        labelled_points(flights, keep=[flight_year()])
        .groupBy(*MODEL_KEY)
        .agg(
            *moments(is_train),
            *named(mean_y=f"avg(CASE WHEN {is_train} THEN y END)", n_all="count(*)"),
        )
        .filter("n_points > 0 AND n_points < n_all")
    )
    models = run_gradient_descent(training_stats).select(*MODEL_KEY, "weight", "mean_y")
    return (
        labelled_points(in_year(flights, year))
        .join(broadcast_if_small(models), list(MODEL_KEY))
        .selectExpr(
            "origin_id",
            "stack(2, 'regression', y - weight * x, 'average', y - mean_y) AS (method, error)",
        )
        .groupBy("origin_id", "method")
        .agg(
            *named(
                n_tested="count(*)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
            )
        )
    )


def search_step_sizes(
    flights: DataFrame,
    step_sizes: Sequence[str] = STEP_SIZES,
    year: int = FORECAST_YEAR - 1,
) -> DataFrame:
    """Compute the pooled RMSE per step size on a validation year, training on the preceding years.

    A linear model's squared error can be derived from three sums over the test points, so a single scan covers
    both training and evaluation for any number of step sizes.
    """
    is_test = f"flight_year = {year:d}"
    test_sums = {
        f"test_{a}{b}": f"sum(if({is_test}, {a} * {b}, 0))"
        for a, b in ("xx", "xy", "yy")
    }
    candidates = (
        labelled_points(before_year(flights, year + 1), keep=[flight_year()])
        .groupBy(*MODEL_KEY)
        .agg(
            *moments(f"NOT {is_test}"),
            *named(n_tested=f"count_if({is_test})", **test_sums),
        )
        .filter("n_points > 0")
        .withColumn("step_size", F.explode(F.lit(list(step_sizes))))
    )
    # Models with no test points only need to be counted; a step size of 0 stops gradient descent immediately.
    model_errors = run_gradient_descent(
        candidates, "if(n_tested > 0, double(step_size), 0D)"
    ).selectExpr(
        "step_size",
        "n_tested",
        "greatest(test_yy - 2 * weight * test_xy + weight * weight * test_xx, 0) AS error",
    )
    all_step_sizes = flights.sparkSession.range(1).select(
        F.explode(F.lit(list(step_sizes))).alias("step_size")
    )
    return (
        model_errors.unionByName(all_step_sizes, allowMissingColumns=True)
        .groupBy("step_size")
        .agg(
            *named(
                n_models="count(n_tested)",
                n_tested="coalesce(sum(n_tested), 0)",
                rmse="sqrt(try_divide(sum(error), sum(n_tested)))",
            )
        )
    )
