"""Test the grouped regression against a worked example and MLlib, and test the jobs that write forecasts."""

import random

import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

from gatehold.plans.forecast import jobs, trend
from gatehold.plans.forecast.days import forecast_days, forecast_delay
from tests import made_up
from tests.compare import assert_dataframes_equal
from tests.examples import FORECAST_EXAMPLE
from tests.made_up import HUB, flight, read_part_lines
from tests.stops import stop_at


def test_gradient_descent_stops_early_and_least_squares_is_exact(spark):
    points = trend.training_points(made_up.flights(spark, FORECAST_EXAMPLE))
    predictions = trend.predict(trend.fit_trend(points)).select(
        "variant", "n_steps", "weight", "predicted_delay"
    )
    assert sorted(map(tuple, predictions.collect())) == [
        pytest.approx(("all", 42, 0.847310387561, 16.454767726)),
        pytest.approx(("delayed", 44, 1.127048952270, 21.887290653)),
    ]
    assert sorted(
        map(
            tuple,
            trend.fit_least_squares(points)
            .select("variant", "weight", "intercept")
            .collect(),
        )
    ) == [
        pytest.approx(("all", 4.683235167, -67.073696308)),
        pytest.approx(("delayed", 4.097178141, -51.946448150)),
    ]


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_grouped_regression_matches_mllib_sgd(spark):
    rng = random.Random(3)
    rows = [
        flight(
            f"{rng.choice(years)}-03-10",
            rng.randrange(delay_bound),
            origin_id=origin,
            dep_time=rng.randrange(2400),
        )
        for origin, years, delay_bound in [
            (1, range(2009, 2019), 200),
            (2, [2001, 2002], 3),
            (3, [2020], 1),
        ]
        for _ in range(40)
    ]
    points = trend.training_points(made_up.flights(spark, rows))
    for model in trend.fit_trend(points, ["all"]).collect():
        origin_points = [
            LabeledPoint(p.y, [p.x])
            for p in points.collect()
            if p.origin_id == model.origin_id
        ]
        mllib_model = LinearRegressionWithSGD.train(
            spark.sparkContext.parallelize(origin_points, 1), iterations=100, step=0.001
        )
        assert model.weight == pytest.approx(mllib_model.weights[0], abs=1e-12)


def test_variant_without_training_points_is_omitted(spark):
    forecasts = forecast_delay(made_up.flights(spark, [flight(delay=0)]), HUB, "03-10")
    assert [row.variant for row in forecasts.collect()] == ["all"]


def test_saved_models_predict_any_year_and_time(spark, tmp_path):
    jobs.save_models(made_up.flights(spark, FORECAST_EXAMPLE), f"{tmp_path}/models")
    row = (
        jobs.predict_from_saved_models(spark, f"{tmp_path}/models", 2021, 600)
        .filter("variant = 'all'")
        .first()
    )
    assert row.predicted_delay == pytest.approx(0.847310387561 * 21.21)


def test_training_points_are_exported_as_text(spark, tmp_path):
    jobs.export_training_points(made_up.flights(spark, FORECAST_EXAMPLE), str(tmp_path))
    assert read_part_lines(tmp_path / "points") == [
        "(10.0,[16.21])",
        "(0.0,[17.42])",
        "(30.0,[17.63])",
        "(20.0,[18.84])",
    ]


@pytest.mark.parametrize("computed", [False, True])
def test_resumed_run_completes_output_without_duplicates(spark, tmp_path, computed):
    flights = made_up.flights(
        spark, [*FORECAST_EXAMPLE, flight("2018-11-20", 5), flight("2016-02-29", 0)]
    )
    days = spark.createDataFrame(
        [("03-10",), ("02-29",), ("07-04",)], "month_day string"
    )
    jobs.run_day_list_job(
        flights, spark.createDataFrame([("11-20",)], days.schema), str(tmp_path)
    )
    with stop_at("computed", computed):
        jobs.run_day_list_job(flights, days, str(tmp_path))
    # Simulate the temporary task output left behind by a killed write.
    expected_df = forecast_days(flights, days)
    expected_df.write.parquet(
        f"{tmp_path}/forecasts/_temporary/0/task_1_m_0",
        partitionBy=["month_day", "variant"],
    )

    jobs.run_day_list_job(
        flights.limit(0) if computed else flights, days, str(tmp_path), resume=True
    )
    assert_dataframes_equal(
        jobs.read_forecasts(spark, str(tmp_path)).select(*expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize(
    ("origin", "month_day", "year"),
    [(HUB, "03-10", 2019), (5, "11-20", 2019), (HUB, "11-20", 2018)],
)
def test_resume_does_not_reuse_run_with_different_parameters(
    spark, tmp_path, origin, month_day, year
):
    november_flights = [
        flight("2017-11-20", 9),
        flight("2018-11-20", 5),
        flight("2018-11-20", 7, origin_id=5),
    ]
    flights = made_up.flights(spark, [*FORECAST_EXAMPLE, *november_flights])
    previous_days, requested_days = (
        spark.createDataFrame([day], trend.MODEL_KEY)
        for day in [(HUB, "11-20"), (origin, month_day)]
    )
    jobs.run_day_list_job(flights, previous_days, str(tmp_path))
    with stop_at("days", committed=False):
        jobs.run_day_list_job(flights, requested_days, str(tmp_path), year)

    jobs.run_day_list_job(flights, requested_days, str(tmp_path), year, resume=True)
    expected_df = forecast_days(flights, requested_days, year)
    assert_dataframes_equal(
        jobs.read_forecasts(spark, str(tmp_path)).select(*expected_df.columns),
        expected_df,
    )
