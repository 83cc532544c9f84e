"""Test that estimates match the exact results within their stated error bounds."""

import numpy as np
import pytest

from gatehold.plans.estimates import queries, sketches
from gatehold.plans.estimates.confidence import delay_mean_confidence
from gatehold.plans.profile.queries import calendar_day_profile
from gatehold.plans.sql_parts import KNOWN_DEPARTURE, known
from gatehold.sources.tables import read_table
from tests import made_up
from tests.compare import assert_dataframes_equal, connect
from tests.made_up import flight

_SPANS = f"(SELECT *, unnest([year(flight_date)::VARCHAR, 'all']) AS span FROM flights WHERE {KNOWN_DEPARTURE})"


def _query_by_key(data_dir: str, sql: str) -> dict:
    return {row[:2]: row[2] for row in connect(data_dir).sql(sql).fetchall()}


def assert_near_quantile(estimate: float, values, p: float, rank_error: float) -> None:
    values = np.asarray(values)
    assert (values < estimate).sum() <= (p + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - rank_error) * len(values) - 1


def test_approx_route_percentiles(spark, data_dir):
    query = f"""SELECT origin_id, dest_id, list(arr_delay_minutes) FROM flights
                WHERE {known("origin_id, dest_id, arr_delay_minutes")} GROUP BY ALL"""
    delays = _query_by_key(data_dir, query)
    rows = queries.approx_route_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.n_flights for row in rows} == {
        route: len(values) for route, values in delays.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for estimate, p in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in delays[row[:2]]
            assert_near_quantile(estimate, delays[row[:2]], p, 0.005)


def test_approx_quartiles_from_sketches(spark, data_dir):
    delays = _query_by_key(
        data_dir,
        f"SELECT origin_id, span, list(dep_delay_minutes) FROM {_SPANS} GROUP BY ALL",
    )
    rows = queries.approx_quartiles_from_summaries(spark, data_dir).collect()
    expected = {
        key: (len(values), min(values), max(values)) for key, values in delays.items()
    }
    assert {
        row[:2]: (row.n_flights, row.min_delay, row.max_delay) for row in rows
    } == expected
    for row in rows:
        assert row.min_delay <= row.q1 <= row.median <= row.q3 <= row.max_delay
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, delays[row[:2]], p, 0.03)


def test_approx_delayed_aircraft(spark, data_dir):
    query = f"""SELECT origin_id, span, list(tail_number) FROM {_SPANS}
                WHERE tail_number IS NOT NULL AND dep_delay_minutes > 0 GROUP BY ALL"""
    tail_numbers = _query_by_key(data_dir, query)
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_delayed_aircraft(spark, data_dir).collect()
    }
    assert estimates == {
        key: (len(t), pytest.approx(len(set(t)), rel=0.05))
        for key, t in tail_numbers.items()
    }


def test_sketches_stay_small_and_accurate_for_high_volume_airport(spark):
    flights = spark.range(600_000).selectExpr(
        "1L AS origin_id",
        "make_date(2018, int(id % 3) + 1, 1) AS flight_date",
        "int(id) + 1 AS dep_delay_minutes",
        "string(id % 100000) AS tail_number",
    )
    delay_sketches = sketches.build_monthly_delay_sketches(flights)
    aircraft_sketches = sketches.build_monthly_aircraft_sketches(flights)
    assert all(
        len(row.sketch) < 20_000
        for row in delay_sketches.collect() + aircraft_sketches.collect()
    )
    assert sketches.estimate_quartiles_from_sketches(
        delay_sketches
    ).first().median == pytest.approx(300_000, abs=0.03 * 600_000)
    assert sketches.estimate_distinct_aircraft(
        aircraft_sketches
    ).first().n_aircraft == pytest.approx(100_000, rel=0.05)


def test_confidence_intervals_contain_profile_means(spark, data_dir):
    intervals = queries.delay_mean_confidence(spark, data_dir)
    common_cols = ["origin_id", "month_day", "n_flights", "n_days", "avg_delay"]
    assert_dataframes_equal(
        intervals.select(*common_cols),
        calendar_day_profile(spark, data_dir).select(*common_cols),
    )
    assert all(
        0 <= row.ci_low <= row.avg_delay <= row.ci_high for row in intervals.collect()
    )


def test_confidence_intervals_do_not_depend_on_partitioning(spark, awkward_dir):
    flights = read_table(spark, awkward_dir, "flights")
    assert_dataframes_equal(
        delay_mean_confidence(flights.repartition(7)), delay_mean_confidence(flights)
    )


def test_confidence_intervals_cover_true_mean_and_widen_for_small_samples(spark):
    rng = np.random.default_rng(5)
    true_means = {
        f"{month:02d}-{day:02d}": rng.lognormal(2.5, 0.5)
        for month in range(1, 13)
        for day in range(1, 29)
    }
    traffic_by_origin = {1: (1, 1), 2: (3, 2), 3: (10, 12)}
    rows = [
        flight(f"{2009 + year}-{month_day}", int(delay), origin_id=origin)
        for origin, (n_years, flights_per_day) in traffic_by_origin.items()
        for month_day, true_mean in true_means.items()
        for year in range(n_years)
        for delay in np.rint(rng.exponential(true_mean / 0.4, flights_per_day))
        * (rng.random(flights_per_day) < 0.4)
    ]
    intervals = delay_mean_confidence(made_up.flights(spark, rows)).toPandas()
    intervals["covers"] = (
        intervals["month_day"]
        .map(true_means)
        .between(intervals["ci_low"], intervals["ci_high"])
    )
    intervals["width"] = intervals["ci_high"] - intervals["ci_low"]
    stats_by_origin = intervals.groupby("origin_id")[["covers", "width"]].mean()
    # Allow three standard errors around 95% coverage. Intervals for single-flight days are intentionally conservative.
    assert (
        stats_by_origin["covers"][[2, 3]].between(0.914, 0.986).all()
        and stats_by_origin["covers"][1] > 0.95
    )
    assert (
        stats_by_origin["width"].is_monotonic_decreasing
        and intervals["width"].min() > 0
    )


def test_single_on_time_flight_never_produces_zero_width_interval(spark):
    on_time_flight = flight(origin_id=1)
    other_flights = [flight(f"2018-03-{day:02d}", day) for day in range(1, 21)]
    interval = (
        delay_mean_confidence(made_up.flights(spark, [on_time_flight, *other_flights]))
        .where("origin_id = 1")
        .first()
    )
    assert interval.ci_low == 0 and 10 < interval.ci_high < 20
    assert delay_mean_confidence(made_up.flights(spark, [on_time_flight])).select(
        "ci_low", "ci_high"
    ).collect() == [(None, None)]
