"""Test the query plans and fallback paths that let jobs scale to large, skewed data."""

import re
import shutil

import pytest

from gatehold.operators.joins import BROADCAST_LIMIT_SETTING
from gatehold.operators.lineage import stage
from gatehold.operators.sequences import GROUP_LIMIT_SETTING
from gatehold.operators.sizing import TASK_ROWS_SETTING
from gatehold.plans.advice import queries as advice
from gatehold.plans.boxplots import queries as boxplots
from gatehold.plans.forecast import queries as forecast
from gatehold.plans.network import queries as network
from gatehold.plans.operations import queries as operations
from gatehold.plans.operations.cancellations import cancelled_flight_waits
from gatehold.plans.operations.connections import missed_connections
from gatehold.plans.profile import queries as profile
from gatehold.plans.profile.incremental import IncrementalProfile
from gatehold.plans.quality import queries as quality
from gatehold.plans.trends.correlation import airport_delay_correlation
from gatehold.plans.trends.sql import AIRPORT_DELAY_CORRELATION
from gatehold.plans.upkeep import queries as upkeep
from gatehold.plans.upkeep.records import publish_months
from gatehold.session import session_settings
from gatehold.sources.tables import read_table
from gatehold.streaming.queries import stream_outlier_alerts
from tests import made_up
from tests.compare import assert_matches_sql
from tests.execution import (
    NO_COALESCE_CONF,
    get_final_plan,
    max_partitions_scanned,
    max_mean_partition_rows,
    count_shuffled_rows,
)
from tests.test_queries import REFERENCE_SQL

LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    GROUP_LIMIT_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    **NO_COALESCE_CONF,
}


@pytest.mark.parametrize(
    "query",
    [
        advice.airport_name_search,
        advice.best_time_for_requests,
        advice.trip_advice_job,
        boxplots.outlier_flights,
        forecast.forecast_backtest,
        network.daily_delay_clusters,
        network.least_delay_paths,
        network.propagation_rank,
        operations.aircraft_delay_chains,
        operations.aircraft_turnarounds,
        operations.cancelled_flight_waits,
        upkeep.correction_history,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_with_broadcast_disabled_and_groups_split(
    spark, awkward_dir, query
):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


def test_correlation_is_independent_of_block_size(spark, awkward_dir):
    correlations = airport_delay_correlation(
        read_table(spark, awkward_dir, "flights"), airports_per_block=1
    )
    assert_matches_sql(correlations, AIRPORT_DELAY_CORRELATION, awkward_dir)


def test_counts_ten_billion_connections_without_materializing_pairs(spark):
    flights = spark.range(200_000).selectExpr(
        "id AS record_id", "id < 100000 AS inbound", "int(id % 100) AS delay"
    )
    flights = flights.selectExpr(
        "record_id",
        "DATE '2018-11-20' AS flight_date",
        "'Q1' AS carrier",
        "if(inbound, 1L, 2L) AS origin_id",
        "if(inbound, 2L, 3L) AS dest_id",
        "if(inbound, 800, 1030) AS crs_dep_time",
        "if(inbound, 1000, 1200) AS crs_arr_time",
        "delay AS dep_delay",
        "delay AS arr_delay",
    )
    assert missed_connections(flights).collect() == [
        (2, "Q1", 10**10, 495 * 10**7, 49.5)
    ]


def test_missed_connections_bounds_partition_size_without_shuffling_events(spark):
    flights = spark.range(40_000).selectExpr(
        "id AS record_id",
        "date_add(DATE '2018-01-01', int(id DIV 100)) AS flight_date",
        "'Q1' AS carrier",
        "id % 100 AS origin_id",
        "id % 100 + 1 AS dest_id",
        "if(id % 2 = 0, 800, 1030) AS crs_dep_time",
        "if(id % 2 = 0, 1000, 1200) AS crs_arr_time",
        "0 AS dep_delay",
        "int(id < 10000) AS arr_delay",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "4000"}):
        counts = missed_connections(stage(flights))
        assert (
            max_mean_partition_rows(counts) <= 4000
            and count_shuffled_rows(counts, "departs") == 0
        )
        assert sorted(counts.collect()) == [
            (airport, "Q1", 400, 100, 25.0) for airport in range(1, 100, 2)
        ]


@pytest.mark.parametrize(
    "task_rows", ["125000", "12", "1"], ids=["no day crowded", "one day", "every day"]
)
def test_missed_connections_ignores_duplicate_and_invalid_rows_at_any_task_size(
    spark, task_rows
):
    def make_leg(origin, dest, dep_time, arr_time, date="2018-03-10", **overrides):
        route = {
            "origin_id": origin,
            "dest_id": dest,
            "crs_dep_time": dep_time,
            "crs_arr_time": arr_time,
        }
        return made_up.flight(date, dep_delay=0, arr_delay=0, **route) | overrides

    inbound = make_leg(1, 2, 800, 1000, arr_delay=1, record_id=99)
    tight_leg = make_leg(2, 3, 1030, 1200)
    outbound = [
        tight_leg,
        tight_leg,
        make_leg(2, 3, 1300, 1400),
        make_leg(2, 3, 1301, 1400),
        make_leg(2, 1, 1100, 1200),
    ]
    null_rows = [
        tight_leg | {name: None}
        for name in ("flight_date", "carrier", "dest_id", "dep_delay", "crs_arr_time")
    ]
    invalid_rows = [make_leg(2, 3, 1075, 1200), make_leg(4, 2, 2300, 1000)]
    next_day = [
        make_leg(1, 2, 800, 1000, "2018-03-11"),
        make_leg(2, 3, 1030, 1200, "2018-03-11"),
    ]
    flights = made_up.flights(
        spark, [inbound, inbound, *outbound, *null_rows, *invalid_rows, *next_day]
    )
    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        assert missed_connections(flights).collect() == [(2, "Q1", 4, 2, 50.0)]
        assert missed_connections(made_up.flights(spark, [])).collect() == []


@pytest.mark.parametrize("group_limit", ["250000", "100"])
def test_cancelled_flight_waits_bounds_partition_size(spark, group_limit):
    flights = spark.range(40_000).selectExpr(
        "id AS record_id",
        "date_add(DATE '2018-01-01', int(id DIV 200)) AS flight_date",
        "'Q1' AS carrier",
        "id % 200 AS origin_id",
        "1L AS dest_id",
        "1200 AS crs_dep_time",
        "int(id < 200) AS cancelled",
        "0 AS diverted",
        "5 AS dep_delay",
    )
    with session_settings(
        spark, {TASK_ROWS_SETTING: "2000", GROUP_LIMIT_SETTING: group_limit}
    ):
        staged_flights = stage(flights)
        assert max_mean_partition_rows(cancelled_flight_waits(staged_flights)) <= 2000
        # Spark plans different shuffles when it knows that a key is constant, so check both inputs.
        for waits in map(cancelled_flight_waits, (staged_flights, flights)):
            assert sorted(waits.collect()) == [
                (i, i + 200, 1445, i + 200, 1445) for i in range(200)
            ]


def test_profile_reads_six_columns_and_shuffles_twice(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(profile.calendar_day_profile(spark, sample_dir))
    assert plan.split("ReadSchema: ")[1].split(">")[0].count(":") == 6
    assert plan.count("Exchange hashpartitioning") == 2


def test_route_and_year_filters_are_pushed_down(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(boxplots.route_boxplot(spark, sample_dir))
    assert (
        "EqualTo(origin_id,11292)" in plan
        and "LessThan(flight_date,2019-01-01)" in plan
    )


@pytest.fixture(scope="module")
def by_month_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case flights partitioned by year and month, plus one forecast run for days in two months."""
    data_dir = tmp_path_factory.mktemp("by-month")
    publish_months(
        read_table(spark, awkward_dir, "flights"), f"{data_dir}/flights.parquet"
    )
    shutil.copy(f"{awkward_dir}/airport_lookup.parquet", data_dir)
    runs = made_up.table(
        spark,
        "forecast_runs",
        [{"run_id": 1, "origin_id": 1, "days_text": "03-10 11-20 07-32"}],
    )
    runs.write.parquet(f"{data_dir}/forecast_runs.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "folders"),
    [
        (advice.best_time_by_airport, 2),
        (boxplots.destination_boxplot, 1),
        (boxplots.route_boxplot, 5),
        (forecast.forecast_days, 6),
        (forecast.forecast_delay, 5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_prunes_unneeded_month_partitions(spark, by_month_dir, query, folders):
    result = query(spark, by_month_dir)
    assert_matches_sql(result, REFERENCE_SQL[query], by_month_dir)
    assert max_partitions_scanned(result) == folders


def test_unrequested_days_are_filtered_before_aggregation(spark, sample_dir):
    plan = get_final_plan(forecast.forecast_days(spark, sample_dir))
    assert plan.index("partial_avg") < plan.index("LeftSemi") < plan.index("FileScan")


def test_month_partitioned_table_can_be_read_as_stream(spark, by_month_dir):
    assert_matches_sql(
        stream_outlier_alerts(spark, by_month_dir),
        REFERENCE_SQL[stream_outlier_alerts],
        by_month_dir,
    )


def test_incremental_profile_pushes_down_time_range_for_each_load(
    spark, sample_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        IncrementalProfile,
        "add_load",
        lambda _, df, n: plans.append(get_final_plan(df[["carrier"]])),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        profile.incremental_calendar_profile(spark, sample_dir)
    assert [re.findall(r"(\w+)\(loaded_at,", plan) for plan in plans] == [
        ["LessThan"],
        ["GreaterThanOrEqual", "LessThan"],
        ["GreaterThanOrEqual"],
    ]


@pytest.mark.parametrize(
    "query",
    [
        boxplots.all_destination_boxplots,
        boxplots.destination_boxplot,
        forecast.forecast_days,
        forecast.forecast_step_search,
    ],
    ids=lambda query: query.__name__,
)
def test_scans_flights_once_without_python_udfs(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert (
        sum(
            "FileScan" in line and "dep_delay_minutes" in line
            for line in plan.splitlines()
        )
        == 1
    )
    assert "Python" not in plan


def test_airport_boxplots_count_outliers_without_collect_list(spark, sample_dir):
    assert "collect_list" not in get_final_plan(
        boxplots.airport_boxplots(spark, sample_dir)
    )


def test_csv_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(quality.monthly_file_coverage(spark, sample_dir)).count(
            "from_csv"
        )
        == 1
    )
