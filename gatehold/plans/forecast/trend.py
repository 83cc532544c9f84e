"""Single-feature regressions of delay on time, fitted for all airports and calendar days at once.

The standard model has no intercept and is fitted by gradient descent with early stopping. The full-batch
gradient depends on the data only through ``mean(x * x)`` and ``mean(x * y)``, so the flights are aggregated
into those means in a single scan, and gradient descent then runs as an expression on each group's row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import month_day, two_digit_year
from gatehold.functions.measures import named
from gatehold.operators.filters import (
    DEPARTURE_COLUMNS,
    filter_complete_rows,
    exclude_year,
)
from gatehold.operators.lineage import spread
from gatehold.plans.defaults import FORECAST_TIME, FORECAST_YEAR
from gatehold.schema import VARIANTS

FORECAST_COLUMNS = (*DEPARTURE_COLUMNS, "dep_time")
MODEL_KEY = ("origin_id", "month_day")

# Gradient descent uses a learning rate of STEP_SIZE / sqrt(t) at step t, until the update is within TOLERANCE.
MAX_STEPS = 100
STEP_SIZE = 0.001
TOLERANCE = 0.001

# Minimum range of the time feature needed to estimate a slope.
_MIN_TIME_SPAN = 1e-6

_VARIANT_FILTERS = {"all": "true", "delayed": "y > 0"}


def time_feature(date: str = "flight_date", hhmm: str = "dep_time") -> Column:
    """Encode a departure as its two-digit year plus ``hhmm`` scaled as a plain number: noon in 2019 is 19.42."""
    return two_digit_year(date) + F.expr(f"{hhmm} * 3.5D / 10000")


def labelled_points(flights: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Return each flight's airport, calendar day, time feature ``x`` and delay label ``y``."""
    return filter_complete_rows(flights, FORECAST_COLUMNS).select(
        *keep,
        "origin_id",
        month_day(),
        time_feature().alias("x"),
        *named(y="double(dep_delay_minutes)"),
    )


def training_points(
    flights: DataFrame, year: int = FORECAST_YEAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled points for all years except the forecast year."""
    return labelled_points(exclude_year(flights, year), keep)


def moments(condition: str = "true") -> list[Column]:
    """Return the sufficient statistics for gradient descent as aggregates over points matching ``condition``."""
    return named(
        n_points=f"count_if({condition})",
        mean_xx=f"avg(CASE WHEN {condition} THEN x * x END)",
        mean_xy=f"avg(CASE WHEN {condition} THEN x * y END)",
    )


def _least_squares_aggregates(condition: str) -> list[Column]:
    x, y = (f"CASE WHEN {condition} THEN {name} END" for name in "xy")
    slope = f"if(max({x}) - min({x}) < {_MIN_TIME_SPAN}, 0D, regr_slope({y}, {x}))"
    return named(
        n_points=f"count({x})", weight=slope, intercept=f"avg({y}) - {slope} * avg({x})"
    )


def run_gradient_descent(
    groups: DataFrame, step_size: str = f"{STEP_SIZE}D", max_steps: int = MAX_STEPS
) -> DataFrame:
    """Fit a model from each row's ``moments``, producing ``n_steps``, ``weight`` and a zero ``intercept``.

    ``step_size`` is a SQL expression, so it can vary by row. Early stopping applies to each row independently.
    """
    gradient = "(fit.weight * mean_xx - mean_xy)"
    fit_sql = f"""aggregate(
        sequence(1, {max_steps:d}),
        struct(0 AS n_steps, 0D AS weight, 0D AS previous),
        (fit, t) -> if(
            abs(fit.weight - fit.previous) < {TOLERANCE}D * greatest(abs(fit.weight), 1D) AND t > 2,
            fit,
            struct(t AS n_steps, fit.weight - {step_size} / sqrt(t) * {gradient} AS weight, fit.weight AS previous)))"""
    # Wrap aggregate() in a generator so it is evaluated once, however many downstream expressions use its fields.
    fitted = spread(groups, MODEL_KEY).selectExpr(
        "*", f"inline(array({fit_sql}))", "0D AS intercept"
    )
    return fitted.drop("mean_xx", "mean_xy", "previous")


def aggregate_points(
    points: DataFrame, variants: Sequence[str] = VARIANTS, agg_fn=moments
) -> DataFrame:
    """Aggregate points by airport, calendar day and variant in a single pass, dropping empty groups."""
    per_variant = (
        F.struct(F.lit(name).alias("variant"), *agg_fn(_VARIANT_FILTERS[name]))
        for name in variants
    )
    return (
        points.groupBy(*MODEL_KEY)
        .agg(F.array(*per_variant).alias("variants"))
        .selectExpr(*MODEL_KEY, "inline(variants)")
        .filter("n_points > 0")
    )


def fit_trend(points: DataFrame, variants: Sequence[str] = VARIANTS) -> DataFrame:
    """Fit the standard model for every airport, calendar day and variant that has points."""
    return run_gradient_descent(aggregate_points(points, variants))


def fit_least_squares(
    points: DataFrame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Fit ordinary least squares with an intercept. Unlike the standard model, it can have a negative slope."""
    return aggregate_points(points, variants, _least_squares_aggregates)


def predict(
    models: DataFrame, year: int = FORECAST_YEAR, hhmm: int = FORECAST_TIME
) -> DataFrame:
    """Add each model's ``predicted_delay`` for a departure at ``hhmm`` in ``year``."""
    x = time_feature(f"make_date({year:d}, 1, 1)", f"{hhmm:d}")
    return models.withColumn(
        "predicted_delay", F.col("weight") * x + F.col("intercept")
    )
