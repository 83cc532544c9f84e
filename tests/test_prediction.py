"""Evaluate models against simple baselines on the holdout year and check for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatehold.plans.prediction import next_day, outlook, queries, timetable
from gatehold.plans.prediction.seasons import season_clusters
from gatehold.plans.sql_parts import DEP_HOUR, KNOWN_DEPARTURE, DISTINCT_RECORDS, clock
from gatehold.schema import CAUSES
from gatehold.sources.tables import read_table
from tests import made_up
from tests.compare import assert_dataframes_equal, connect, solve_ridge_effects
from tests.made_up import flight


@pytest.fixture(scope="module")
def departures(sample_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the sample departures into training (before 2019) and holdout (2019) sets."""
    columns = "record_id, origin_id, year(flight_date) AS y, month(flight_date) AS m, dep_delay_minutes AS delay"
    pdf = (
        connect(sample_dir)
        .sql(
            f"SELECT {columns} FROM {DISTINCT_RECORDS} WHERE {KNOWN_DEPARTURE} ORDER BY 1"
        )
        .df()
    )
    return pdf[pdf["y"] < 2019], pdf[pdf["y"] == 2019]


def _score_held_out(
    query, spark, sample_dir, holdout_pdf: pd.DataFrame
) -> pd.DataFrame:
    scored_pdf = query(spark, sample_dir).orderBy("record_id").toPandas()
    assert list(scored_pdf["record_id"]) == list(holdout_pdf["record_id"])
    return scored_pdf


def _mean_squared_error(predicted, actual, weights=None) -> float:
    return np.average(
        np.square(np.asarray(predicted, float) - np.asarray(actual, float)),
        weights=weights,
    )


def test_adjusted_effects_match_exact_ridge_solution(spark, data_dir):
    factors = ["airport", "carrier", "month", "hour"]
    rows = f"""SELECT origin_id AS airport, carrier, month(flight_date) AS month, {DEP_HOUR} AS hour, dep_delay_minutes
               FROM flights WHERE {KNOWN_DEPARTURE} AND carrier IS NOT NULL AND {clock()}"""
    rows = connect(data_dir).sql(rows).df()
    effects = queries.adjusted_delay_effects(spark, data_dir).collect()
    expected = solve_ridge_effects(rows, factors, "dep_delay_minutes", 100)
    assert {
        f"{row.factor}={row.factor_value}": row.effect_minutes for row in effects
    } == pytest.approx(expected, abs=1e-6)
    counts = {
        (factor, str(value)): n
        for factor in factors
        for value, n in rows[factor].value_counts().items()
    }
    assert {row[:2]: row.n_flights for row in effects} == counts


def test_delay_probability_beats_training_base_rate(spark, sample_dir, departures):
    train_pdf, holdout_pdf = departures
    scored_pdf = _score_held_out(
        queries.flight_delay_probability, spark, sample_dir, holdout_pdf
    )
    assert list(scored_pdf["was_delayed"]) == list(holdout_pdf["delay"] > 0)
    assert scored_pdf["delay_probability"].between(0, 1).all()
    baseline_mse = _mean_squared_error(
        (train_pdf["delay"] > 0).mean(), scored_pdf["was_delayed"]
    )
    assert (
        _mean_squared_error(scored_pdf["delay_probability"], scored_pdf["was_delayed"])
        < 0.97 * baseline_mse
    )


def test_delay_regression_beats_training_mean(spark, sample_dir, departures):
    train_pdf, holdout_pdf = departures
    scored_pdf = _score_held_out(
        queries.flight_delay_regression, spark, sample_dir, holdout_pdf
    )
    assert list(scored_pdf["actual_delay"]) == list(holdout_pdf["delay"])
    assert _mean_squared_error(
        scored_pdf["predicted_delay"], holdout_pdf["delay"]
    ) < 0.99 * _mean_squared_error(train_pdf["delay"].mean(), holdout_pdf["delay"])


def test_delay_buffers_have_90_percent_coverage_and_beat_global_quantile(
    spark, sample_dir, departures
):
    train_pdf, holdout_pdf = departures
    scored_pdf = _score_held_out(
        queries.flight_delay_buffer, spark, sample_dir, holdout_pdf
    )

    def pinball_loss(buffers) -> float:
        residuals = scored_pdf["actual_delay"] - buffers
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    assert (
        0.85
        <= (scored_pdf["actual_delay"] <= scored_pdf["buffer_minutes"]).mean()
        <= 0.95
    )
    assert pinball_loss(scored_pdf["buffer_minutes"]) < 0.98 * pinball_loss(
        train_pdf["delay"].quantile(0.9)
    )


def test_cause_probabilities_beat_training_class_priors(spark, sample_dir):
    cause_columns = ", ".join(
        f"coalesce({cause}_delay, 0) AS {cause}" for cause in CAUSES
    )
    rows = f"SELECT record_id, year(flight_date) AS y, {cause_columns} FROM {DISTINCT_RECORDS} WHERE origin_id IS NOT NULL ORDER BY 1"
    rows = connect(sample_dir).sql(rows).df().dropna()
    rows = rows[rows[list(CAUSES)].max(axis=1) > 0]
    one_hot = np.eye(len(CAUSES))[rows[list(CAUSES)].to_numpy().argmax(axis=1)]
    y_train = one_hot[(rows["y"] < 2019).to_numpy(bool)]
    y_holdout = one_hot[(rows["y"] == 2019).to_numpy(bool)]

    scored_pdf = _score_held_out(
        queries.main_cause_prediction, spark, sample_dir, rows[rows["y"] == 2019]
    )
    probabilities = scored_pdf[[f"p_{cause}" for cause in CAUSES]].to_numpy()
    assert list(scored_pdf["main_cause"]) == [
        CAUSES[i] for i in y_holdout.argmax(axis=1)
    ]
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert _mean_squared_error(probabilities, y_holdout) < 0.97 * _mean_squared_error(
        y_train.mean(axis=0), y_holdout
    )


def test_airport_ranking_beats_national_delay_rate(spark, sample_dir, departures):
    train_pdf, holdout_pdf = departures
    ranked_pdf = (
        queries.future_least_delay_airports(spark, sample_dir)
        .toPandas()
        .set_index("origin_id")
    )
    assert set(ranked_pdf.index) == {*train_pdf["origin_id"], *holdout_pdf["origin_id"]}
    sorted_pdf = ranked_pdf.sort_values(["predicted_probability", "origin_id"])
    assert list(sorted_pdf["airport_rank"]) == [*range(1, len(ranked_pdf) + 1)]

    actual_pdf = (
        (holdout_pdf["delay"] > 0)
        .groupby(holdout_pdf["origin_id"])
        .agg(["mean", "size"])
    )
    eval_pdf = ranked_pdf.loc[actual_pdf.index]
    assert eval_pdf[["actual_probability", "n_flights"]].to_numpy() == pytest.approx(
        actual_pdf.to_numpy()
    )
    baseline_mse = _mean_squared_error(
        (train_pdf["delay"] > 0).mean(), actual_pdf["mean"], actual_pdf["size"]
    )
    assert (
        _mean_squared_error(
            eval_pdf["predicted_probability"], actual_pdf["mean"], actual_pdf["size"]
        )
        < 0.95 * baseline_mse
    )


def test_airport_with_single_on_time_flight_does_not_rank_first(spark):
    history = {1: (0, 1), 2: (40, 200), 3: (100, 200), 4: (90, 200)}
    rows = [
        flight(delay=int(i < k), origin_id=origin)
        for origin, (k, n) in history.items()
        for i in range(n)
    ]
    ranked_df = outlook.future_least_delay_airports(made_up.flights(spark, rows))
    assert ranked_df.where("airport_rank = 1").first().origin_id == 2


def test_monthly_outlook_beats_global_mean(spark, sample_dir, departures):
    train_pdf, holdout_pdf = departures
    forecast_pdf = (
        queries.monthly_delay_outlook(spark, sample_dir)
        .toPandas()
        .set_index(["origin_id", "flight_month"])
    )
    airports = {*train_pdf["origin_id"], *holdout_pdf["origin_id"]}
    assert sorted(forecast_pdf.index) == [
        (airport, month) for airport in sorted(airports) for month in range(1, 13)
    ]

    actual_pdf = holdout_pdf.groupby(["origin_id", "m"])["delay"].agg(["mean", "size"])
    eval_pdf = forecast_pdf.loc[actual_pdf.index]
    assert eval_pdf[["actual_delay", "n_flights"]].to_numpy() == pytest.approx(
        actual_pdf.to_numpy()
    )
    assert forecast_pdf["actual_delay"].count() == len(actual_pdf)
    baseline_mse = _mean_squared_error(
        train_pdf["delay"].mean(), actual_pdf["mean"], actual_pdf["size"]
    )
    assert (
        _mean_squared_error(
            eval_pdf["predicted_delay"], actual_pdf["mean"], actual_pdf["size"]
        )
        < 0.95 * baseline_mse
    )


def test_next_day_forecasts_beat_per_airport_mean(spark, sample_dir, departures):
    train_pdf, holdout_pdf = departures
    forecast_pdf = queries.next_day_airport_delay(spark, sample_dir).toPandas()
    assert forecast_pdf["n_flights"].sum() == len(holdout_pdf)
    assert forecast_pdf["n_flights"] @ forecast_pdf["actual_delay"] == pytest.approx(
        holdout_pdf["delay"].sum()
    )
    airport_means = (
        forecast_pdf["origin_id"]
        .map(train_pdf.groupby("origin_id")["delay"].mean())
        .fillna(train_pdf["delay"].mean())
    )
    baseline_mse = _mean_squared_error(
        airport_means, forecast_pdf["actual_delay"], forecast_pdf["n_flights"]
    )
    assert (
        _mean_squared_error(
            forecast_pdf["predicted_delay"],
            forecast_pdf["actual_delay"],
            forecast_pdf["n_flights"],
        )
        < 0.99 * baseline_mse
    )


def test_delays_affect_next_day_forecast_without_same_day_leakage(spark):
    def get_forecasts(delay_sql: str) -> dict[str, float]:
        flights_df = spark.range(20 * 800).selectExpr(
            "id AS record_id",
            "date_add(DATE '2017-01-01', int(id DIV 20)) AS flight_date",
            "'Q1' AS carrier",
            "1L AS origin_id",
            "2L AS dest_id",
            "int(id % 20) * 100 AS crs_dep_time",
            f"if(flight_date = '2019-02-10', {delay_sql}, id DIV 460 % 2 * 30 + id % 20) AS dep_delay_minutes",
        )
        return {
            str(row.flight_date): row.predicted_delay
            for row in next_day.next_day_delays(flights_df).collect()
        }

    baseline = get_forecasts("0")
    perturbed = get_forecasts("if(id % 20 < 10, 200, NULL)")
    assert all(
        perturbed[date] == pytest.approx(baseline[date])
        for date in baseline
        if date <= "2019-02-10"
    )
    assert perturbed["2019-02-11"] > baseline["2019-02-11"] + 20


def test_monthly_outlook_captures_trend_and_seasonality(spark):
    flights_df = spark.range(240_000).selectExpr(
        "id AS record_id", "int(id DIV 24000) AS y", "int(id % 12) + 1 AS m"
    )
    flights_df = flights_df.selectExpr(
        "record_id",
        "1L AS origin_id",
        "make_date(2009 + y, m, 1) AS flight_date",
        "10 + 2 * y + if(m = 7, 20, 0) AS dep_delay_minutes",
    )
    predicted = dict(
        outlook.monthly_delay_outlook(flights_df)
        .select("flight_month", "predicted_delay")
        .collect()
    )
    assert predicted == pytest.approx(
        {month: 50 if month == 7 else 30 for month in range(1, 13)}, abs=0.5
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (timetable.expected_delays, ["record_id", "predicted_delay"]),
        (timetable.delay_buffers, ["record_id", "buffer_minutes"]),
        (
            timetable.main_cause_probabilities,
            ["record_id", *(f"p_{cause}" for cause in CAUSES)],
        ),
        (outlook.future_least_delay_airports, ["origin_id", "predicted_probability"]),
        (
            outlook.monthly_delay_outlook,
            ["origin_id", "flight_month", "predicted_delay"],
        ),
    ],
)
def test_predictions_are_valid_and_have_no_target_leakage(
    spark, awkward_dir, model, columns
):
    predictions_df = model(read_table(spark, awkward_dir, "flights")).select(*columns)
    assert_dataframes_equal(
        model(_read_with_perturbed_future(spark, awkward_dir)).select(*columns),
        predictions_df,
    )
    values = predictions_df.toPandas().to_numpy(float)
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


def test_saved_probability_model_has_no_target_leakage(spark, awkward_dir, tmp_path):
    timetable.save_delay_probability_model(
        read_table(spark, awkward_dir, "flights"), f"{tmp_path}/a"
    )
    timetable.save_delay_probability_model(
        _read_with_perturbed_future(spark, awkward_dir), f"{tmp_path}/b"
    )
    assert_dataframes_equal(
        spark.read.parquet(f"{tmp_path}/a"), spark.read.parquet(f"{tmp_path}/b")
    )


def _read_with_perturbed_future(spark, data_dir: str):
    perturbations = {
        "dep_delay_minutes": "dep_delay_minutes + 77",
        "nas_delay": "weather_delay",
        "weather_delay": "nas_delay",
    }
    columns = {
        name: F.expr(f"if(year(flight_date) >= 2019, {sql}, {name})")
        for name, sql in perturbations.items()
    }
    return read_table(spark, data_dir, "flights").withColumns(columns)


def test_each_airport_is_assigned_to_nearest_centroid(spark, data_dir):
    rows = f"SELECT origin_id, month(flight_date) AS m, dep_delay_minutes > 0 AS d FROM flights WHERE {KNOWN_DEPARTURE}"
    rows = connect(data_dir).sql(rows).df()
    airport_rates = rows.groupby("origin_id")["d"].mean()
    monthly_rates_pdf = (
        rows.pivot_table("d", "m", "origin_id")
        .reindex(range(1, 13))
        .fillna(airport_rates)
        .T
    )

    clusters_pdf = (
        queries.airport_season_clusters(spark, data_dir)
        .toPandas()
        .set_index("origin_id")
        .sort_index()
    )
    assert np.stack(clusters_pdf["monthly_shares"]) == pytest.approx(
        monthly_rates_pdf.to_numpy()
    )
    centroids_pdf = monthly_rates_pdf.groupby(clusters_pdf["cluster_id"]).mean()
    assert list(centroids_pdf.index) == sorted(
        members.min() for members in clusters_pdf.groupby("cluster_id").groups.values()
    )
    assert len(centroids_pdf) == 5
    distances = np.linalg.norm(
        monthly_rates_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert clusters_pdf["centre_distance"].to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


@pytest.mark.parametrize(
    ("delays", "clusters"), [([0, 0], [1, 1]), ([0, 5, 0, 5], [1, 2, 1, 2])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, delays, clusters
):
    flights_df = made_up.flights(
        spark, (flight(delay=delay, origin_id=i) for i, delay in enumerate(delays, 1))
    )
    assert [
        row.cluster_id
        for row in season_clusters(flights_df).orderBy("origin_id").collect()
    ] == clusters
