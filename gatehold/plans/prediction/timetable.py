"""Per-flight predictions from timetable features: airports, airline, date and scheduled hour.

All predictors train on the records dated before ``year`` and score each record in ``year`` once. They share
one additive model, which trains in a single pass over the flights and is stored as a small table. Each factor's
regularisation penalty is tuned in the same pass, using the last training year as the validation set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.clock import hhmm_to_hour, is_valid_hhmm
from gatehold.functions.measures import named
from gatehold.operators.additive import OVERALL, apply_additive, fit_additive
from gatehold.operators.filters import (
    before_year,
    filter_complete_rows,
    deduplicate_records,
    in_year,
    filter_known_departures,
    filter_valid_schedule,
)
from gatehold.plans.defaults import FORECAST_YEAR
from gatehold.schema import CAUSES, ROUTE
from gatehold.sources.files import glob_escape
from gatehold.sources.sinks import write_table

FACTORS = ("airport", "destination", "route", "carrier", "month", "weekday", "hour")

# Candidate penalties, as counts of zero-effect pseudo-flights per level. The last effectively drops the factor.
PENALTIES = (100, 10, 30, 300, 1_000, 1e15)

# Added to the expected delay before scaling, so flights predicted to be on time still get a buffer.
_BUFFER_BASE_MINUTES = 5

_TIMETABLE_COLUMNS = ("flight_date", "carrier", *ROUTE, "crs_dep_time")


def _factor_columns() -> list[Column]:
    return [
        *named(
            airport="origin_id",
            destination="dest_id",
            route="concat_ws('>', origin_id, dest_id)",
            carrier="carrier",
            month="month(flight_date)",
            weekday="weekday(flight_date)",
        ),
        F.when(is_valid_hhmm(), hhmm_to_hour()).alias("hour"),
    ]


def _build_examples(flights: DataFrame, **targets: str) -> DataFrame:
    """Return deduplicated records with their factor columns and the given target columns."""
    records = deduplicate_records(
        flights.select("record_id", *_TIMETABLE_COLUMNS, *named(**targets)),
        [*_TIMETABLE_COLUMNS, *targets],
    )
    return records.select("record_id", "flight_date", *_factor_columns(), *targets)


def _fit_timetable_model(flights: DataFrame, year: int, **targets: str) -> DataFrame:
    examples = _build_examples(before_year(flights, year), **targets)
    return fit_additive(
        examples, FACTORS, list(targets), PENALTIES, f"year(flight_date) = {year - 1:d}"
    )


def _score(flights: DataFrame, model: DataFrame, **targets: str) -> DataFrame:
    return apply_additive(
        _build_examples(flights, **targets), model, FACTORS, list(targets)
    )


def adjusted_effects(
    flights: DataFrame,
    factors: Sequence[str] = ("airport", "carrier", "month", "hour"),
    penalty: float = 100.0,
) -> DataFrame:
    """Estimate each factor level's effect on departure delay in minutes, controlling for the other factors."""
    scheduled = filter_valid_schedule(
        filter_complete_rows(filter_known_departures(flights), ["carrier"])
    )
    model = fit_additive(
        scheduled.select(*_factor_columns(), "dep_delay_minutes"),
        factors,
        ["dep_delay_minutes"],
        [penalty],
    )
    return model.filter(F.col("factor") != OVERALL).selectExpr(
        "factor",
        "level AS factor_value",
        "n_rows AS n_flights",
        "dep_delay_minutes AS effect_minutes",
    )


def save_delay_probability_model(
    flights: DataFrame, path: str, year: int = FORECAST_YEAR
) -> None:
    """Fit the departure delay probability model on the years before ``year`` and save it to ``path``."""
    write_table(
        _fit_timetable_model(
            filter_known_departures(flights), year, was_delayed="dep_delay_minutes > 0"
        ),
        path,
    )


def delay_probabilities(
    flights: DataFrame, model_path: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Score a year's flights with a saved model, clipping probabilities to [0.01, 0.99]."""
    model = flights.sparkSession.read.parquet(glob_escape(model_path))
    scored = _score(
        in_year(filter_known_departures(flights), year),
        model,
        was_delayed="dep_delay_minutes > 0",
    )
    return scored.selectExpr(
        "record_id",
        "was_delayed",
        "least(greatest(expected_was_delayed, 0.01D), 0.99D) AS delay_probability",
    )


def with_expected_delay(
    scheduled: DataFrame, history: DataFrame, year: int
) -> DataFrame:
    """Return each scheduled record's date, factors, ``delay`` and ``expected_delay``.

    The model is trained on the records in ``history`` dated before ``year``.
    """
    model = _fit_timetable_model(
        filter_known_departures(history), year, delay="dep_delay_minutes"
    )
    return _score(scheduled, model, delay="dep_delay_minutes")


def expected_delays(flights: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return each flight's predicted and actual departure delay in minutes."""
    return with_expected_delay(
        in_year(filter_known_departures(flights), year), flights, year
    ).selectExpr(
        "record_id",
        "delay AS actual_delay",
        "greatest(expected_delay, 0D) AS predicted_delay",
    )


def delay_buffers(
    flights: DataFrame, year: int = FORECAST_YEAR, coverage: float = 0.9
) -> DataFrame:
    """Predict an upper bound on each flight's delay that holds with probability ``coverage``.

    The variance of delay grows with its expected value, so the buffer scales with that value. The
    multiplier is calibrated to achieve the requested coverage on the training flights.
    """
    departures = filter_known_departures(flights)
    model = _fit_timetable_model(departures, year, delay="dep_delay_minutes")
    scale = f"(greatest(expected_delay, 0D) + {_BUFFER_BASE_MINUTES})"
    scored_train = _score(
        before_year(departures, year), model, delay="dep_delay_minutes"
    )
    (multiplier,) = scored_train.selectExpr(
        f"greatest(percentile_approx(delay / {scale}, {coverage}), 0D)"
    ).first()
    return _score(
        in_year(departures, year), model, delay="dep_delay_minutes"
    ).selectExpr(
        "record_id",
        "delay AS actual_delay",
        f"{multiplier!r}D * {scale} AS buffer_minutes",
    )


def main_cause_probabilities(
    flights: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return the actual main cause and predicted per-cause probabilities for flights with a recorded delay cause."""
    delay_exprs = [f"coalesce({cause}_delay, 0)" for cause in CAUSES]
    max_delay = f"greatest({', '.join(delay_exprs)})"
    when_clauses = " ".join(
        f"WHEN {expr} THEN '{cause}'" for expr, cause in zip(delay_exprs, CAUSES)
    )
    delayed = (
        filter_complete_rows(flights, ["origin_id"])
        .filter(f"{max_delay} > 0")
        .selectExpr(
            "record_id",
            *_TIMETABLE_COLUMNS,
            f"CASE {max_delay} {when_clauses} END AS main_cause",
        )
    )
    targets = {f"is_{cause}": f"main_cause = '{cause}'" for cause in CAUSES}
    weights = {cause: f"greatest(expected_is_{cause}, 0.001D)" for cause in CAUSES}
    main_cause_clauses = " ".join(f"WHEN is_{cause} THEN '{cause}'" for cause in CAUSES)
    return _score(
        in_year(delayed, year),
        _fit_timetable_model(delayed, year, **targets),
        **targets,
    ).selectExpr(
        "record_id",
        f"CASE {main_cause_clauses} END AS main_cause",
        *(
            f"{weight} / ({' + '.join(weights.values())}) AS p_{cause}"
            for cause, weight in weights.items()
        ),
    )
