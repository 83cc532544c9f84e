"""Test every query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatehold.catalog import get_named_queries
from gatehold.plans.advice import queries as advice
from gatehold.plans.advice import sql as advice_sql
from gatehold.plans.boxplots import queries as boxplots
from gatehold.plans.boxplots import sql as boxplots_sql
from gatehold.plans.forecast import queries as forecast
from gatehold.plans.forecast import sql as forecast_sql
from gatehold.plans.ingest import queries as ingest
from gatehold.plans.ingest import sql as ingest_sql
from gatehold.plans.network import queries as network
from gatehold.plans.network import sql as network_sql
from gatehold.plans.operations import queries as operations
from gatehold.plans.operations import sql as operations_sql
from gatehold.plans.profile import queries as profile
from gatehold.plans.profile import sql as profile_sql
from gatehold.plans.quality import queries as quality
from gatehold.plans.quality import sql as quality_sql
from gatehold.plans.trends import queries as trends
from gatehold.plans.trends import sql as trends_sql
from gatehold.plans.upkeep import queries as upkeep
from gatehold.plans.upkeep import sql as upkeep_sql
from gatehold.streaming import queries as streaming
from gatehold.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    ingest.load_flight_csv: ingest_sql.LOAD_FLIGHT_CSV,
    profile.calendar_day_profile: profile_sql.CALENDAR_DAY_PROFILE,
    profile.daily_airport_delays: profile_sql.DAILY_AIRPORT_DELAYS,
    profile.profile_walk_forward: profile_sql.PROFILE_WALK_FORWARD,
    profile.calendar_profile_job: profile_sql.CALENDAR_PROFILE_JOB,
    profile.incremental_calendar_profile: profile_sql.INCREMENTAL_CALENDAR_PROFILE,
    boxplots.all_route_boxplots: boxplots_sql.ALL_ROUTE_BOXPLOTS,
    boxplots.airport_boxplots: boxplots_sql.AIRPORT_BOXPLOTS,
    boxplots.outlier_flights: boxplots_sql.OUTLIER_FLIGHTS,
    boxplots.top_destinations: boxplots_sql.TOP_DESTINATIONS,
    boxplots.all_destination_boxplots: boxplots_sql.ALL_DESTINATION_BOXPLOTS,
    boxplots.route_boxplot: boxplots_sql.ROUTE_BOXPLOT,
    boxplots.route_boxplot_delayed: boxplots_sql.ROUTE_BOXPLOT_DELAYED,
    boxplots.destination_boxplot: boxplots_sql.DESTINATION_BOXPLOT,
    boxplots.destination_boxplot_delayed: boxplots_sql.DESTINATION_BOXPLOT_DELAYED,
    boxplots.route_boxplot_job: boxplots_sql.ROUTE_BOXPLOT_JOB,
    boxplots.destination_boxplot_job: boxplots_sql.DESTINATION_BOXPLOT_JOB,
    forecast.day_list_tokens: forecast_sql.DAY_LIST_TOKENS,
    forecast.forecast_training_points: forecast_sql.FORECAST_TRAINING_POINTS,
    forecast.forecast_delay: forecast_sql.FORECAST_DELAY,
    forecast.forecast_delay_delayed: forecast_sql.FORECAST_DELAY_DELAYED,
    forecast.forecast_days: forecast_sql.FORECAST_DAYS,
    forecast.forecast_all_airports: forecast_sql.FORECAST_ALL_AIRPORTS,
    forecast.forecast_least_squares: forecast_sql.FORECAST_LEAST_SQUARES,
    forecast.forecast_backtest: forecast_sql.FORECAST_BACKTEST,
    forecast.forecast_step_search: forecast_sql.FORECAST_STEP_SEARCH,
    forecast.forecast_day_job: forecast_sql.FORECAST_DAY_JOB,
    forecast.forecast_day_report: forecast_sql.FORECAST_DAY_REPORT,
    forecast.forecast_day_lists: forecast_sql.FORECAST_DAY_LISTS,
    forecast.forecast_report: forecast_sql.FORECAST_REPORT,
    advice.least_delay_airports: advice_sql.LEAST_DELAY_AIRPORTS,
    advice.nearby_better_airports: advice_sql.NEARBY_BETTER_AIRPORTS,
    advice.airport_name_search: advice_sql.AIRPORT_NAME_SEARCH,
    advice.best_time_to_fly: advice_sql.BEST_TIME_TO_FLY,
    advice.best_time_by_airport: advice_sql.BEST_TIME_BY_AIRPORT,
    advice.best_time_by_carrier: advice_sql.BEST_TIME_BY_CARRIER,
    advice.best_time_for_requests: advice_sql.BEST_TIME_FOR_REQUESTS,
    advice.trip_advice_job: advice_sql.TRIP_ADVICE,
    advice.chronically_late_flights: advice_sql.CHRONICALLY_LATE_FLIGHTS,
    advice.best_carrier_per_route: advice_sql.BEST_CARRIER_PER_ROUTE,
    advice.city_market_routes: advice_sql.CITY_MARKET_ROUTES,
    advice.delay_causes: advice_sql.DELAY_CAUSES,
    advice.delay_length_bands: advice_sql.DELAY_LENGTH_BANDS,
    advice.cancellation_reasons: advice_sql.CANCELLATION_REASONS,
    upkeep.merge_flight_corrections: upkeep_sql.MERGE_FLIGHT_CORRECTIONS,
    upkeep.correction_history: upkeep_sql.CORRECTION_HISTORY,
    upkeep.dedupe_flight_records: upkeep_sql.DEDUPE_FLIGHT_RECORDS,
    upkeep.republish_months: upkeep_sql.REPUBLISH_MONTHS,
    upkeep.flight_times_utc: upkeep_sql.FLIGHT_TIMES_UTC,
    upkeep.airport_code_history: upkeep_sql.AIRPORT_CODE_HISTORY,
    quality.airport_count: quality_sql.AIRPORT_COUNT,
    quality.analysis_row_coverage: quality_sql.ANALYSIS_ROW_COVERAGE,
    quality.column_fill_by_year: quality_sql.COLUMN_FILL_BY_YEAR,
    quality.monthly_file_coverage: quality_sql.MONTHLY_FILE_COVERAGE,
    quality.airport_lookup_gaps: quality_sql.AIRPORT_LOOKUP_GAPS,
    quality.flight_record_audit: quality_sql.FLIGHT_RECORD_AUDIT,
    trends.carrier_monthly_scorecard: trends_sql.CARRIER_MONTHLY_SCORECARD,
    trends.schedule_padding: trends_sql.SCHEDULE_PADDING,
    trends.delay_rollup: trends_sql.DELAY_ROLLUP,
    trends.weekday_hour_delays: trends_sql.WEEKDAY_HOUR_DELAYS,
    trends.airport_year_over_year: trends_sql.AIRPORT_YEAR_OVER_YEAR,
    trends.rolling_airport_delay: trends_sql.ROLLING_AIRPORT_DELAY,
    trends.disruption_spells: trends_sql.DISRUPTION_SPELLS,
    trends.abnormal_airport_days: trends_sql.ABNORMAL_AIRPORT_DAYS,
    trends.airport_delay_correlation: trends_sql.AIRPORT_DELAY_CORRELATION,
    network.route_delay_carryover: network_sql.ROUTE_DELAY_CARRYOVER,
    network.propagation_rank: network_sql.PROPAGATION_RANK,
    network.daily_delay_clusters: network_sql.DAILY_DELAY_CLUSTERS,
    network.delay_reach: network_sql.DELAY_REACH,
    network.least_delay_paths: network_sql.LEAST_DELAY_PATHS,
    operations.aircraft_turnarounds: operations_sql.AIRCRAFT_TURNAROUNDS,
    operations.aircraft_delay_chains: operations_sql.AIRCRAFT_DELAY_CHAINS,
    operations.missed_connections: operations_sql.MISSED_CONNECTIONS,
    operations.cancelled_flight_waits: operations_sql.CANCELLED_FLIGHT_WAITS,
    operations.departure_congestion: operations_sql.DEPARTURE_CONGESTION,
    operations.peak_departure_backlog: operations_sql.PEAK_DEPARTURE_BACKLOG,
    operations.diversion_airports: operations_sql.DIVERSION_AIRPORTS,
    streaming.stream_csv_daily_totals: streaming_sql.STREAM_CSV_DAILY_TOTALS,
    streaming.stream_forecast_refresh: streaming_sql.STREAM_FORECAST_REFRESH,
    streaming.stream_latest_corrections: streaming_sql.STREAM_LATEST_CORRECTIONS,
    streaming.stream_correction_match: streaming_sql.STREAM_CORRECTION_MATCH,
    streaming.stream_departure_windows: streaming_sql.STREAM_DEPARTURE_WINDOWS,
    streaming.stream_delay_bursts: streaming_sql.STREAM_DELAY_BURSTS,
    streaming.stream_outlier_alerts: streaming_sql.STREAM_OUTLIER_ALERTS,
}


def _parametrize_queries(queries, tables: str):
    return pytest.mark.parametrize(
        ("query", "tables"), [pytest.param(q, tables, id=q.__name__) for q in queries]
    )


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected test cases concurrently, since a query on small tables leaves most cores idle."""

    def run_query(query, session, data_dir):
        return query(session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (query, tables): pool.submit(
            run_query, query, spark.newSession(), request.getfixturevalue(tables)
        )
        for query, tables in ((case["query"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query, tables):
    return running[query, tables].result()


@_parametrize_queries(REFERENCE_SQL, "sample_dir")
def test_matches_sql_on_sample_tables(result, query, sample_dir):
    assert_matches_sql(result, REFERENCE_SQL[query], sample_dir)


@_parametrize_queries(REFERENCE_SQL, "awkward_dir")
def test_matches_sql_on_edge_case_tables(result, query, awkward_dir):
    assert_matches_sql(result, REFERENCE_SQL[query], awkward_dir)
    assert result.num_rows > 0


@_parametrize_queries(get_named_queries().values(), "empty_dir")
def test_handles_empty_tables(result, query, empty_dir):
    if query in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[query], empty_dir)
    else:
        assert result.num_rows == 0
