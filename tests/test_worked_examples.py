"""Test queries on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from gatehold.catalog import get_named_queries
from tests import made_up
from tests.examples import FORECAST_EXAMPLE
from tests.made_up import HEADER, HUB, SPOKE, to_csv_line, day, flight

_EXAMPLES = {}


def example(
    name: str,
    flights: list[dict],
    expected: list[tuple],
    where: str = "true",
    **tables: list[dict],
) -> None:
    """Register a query's input tables and the rows expected after filtering its output by `where`."""
    _EXAMPLES[name] = (
        {"flights": made_up.make_records(flights), **tables},
        where,
        expected,
    )


def make_flights(delays, date: str = "2018-03-10", **overrides) -> list[dict]:
    return [flight(date, delay, **overrides) for delay in delays]


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{text}+00:00")


# Airport 2 propagates a quarter of its score to airport 1 and the rest to 3, so it converges to s = 1/4 - 0.2125 s.
example(
    "propagation_rank",
    [
        flight(delay=30, arr_delay_minutes=10, origin_id=1, dest_id=2),
        flight(delay=99, arr_delay_minutes=None, origin_id=1, dest_id=2),
        flight(delay=30, arr_delay_minutes=40, origin_id=3, dest_id=2),
        flight(delay=0, origin_id=2, dest_id=1),
        flight(delay=50, origin_id=4, dest_id=None),
    ],
    [(1, 0.25), (2, 0.206186), (3, 0.337629), (4, 0.206186)],
)

example(
    "airport_count",
    [
        flight(origin_id=a, dest_id=b, div1_airport_id=9)
        for a, b in [(1, 2), (1, 2), (None, 3), (2, None)]
    ],
    [(3, 2, 2)],
)

example(
    "least_delay_airports",
    [
        *make_flights([-3, 5, 5, 0], origin_id=2),
        *make_flights([0, 1], origin_id=1),
        flight(origin_id=3),
        flight(delay=9, origin_id=3, arr_delay_minutes=None),
    ],
    [(3, 1, 1, 0.0), (1, 2, 2, 0.5), (2, 3, 4, 0.5)],
)

example(
    "best_time_by_airport",
    [
        *(flight(date, 0, origin_id=1) for date in ("2018-12-14", "2018-01-16")),
        flight("2018-12-15", 5, origin_id=1),
        *(
            flight("2018-01-15", 5, origin_id=1, crs_dep_time=hhmm)
            for hhmm in (100, 2400)
        ),
        *make_flights([2, None], "2017-12-15", origin_id=2),
        flight("2018-12-15", 4, origin_id=2, crs_dep_time=1259),
        flight("2018-12-15", 0, origin_id=2, crs_dep_time=1260),
    ],
    [(1, "01-15", 0, 5.0, 1), (2, "12-15", 12, 3.0, 2)],
)

example(
    "best_time_to_fly",
    [
        flight("2018-12-31", 3),
        flight("2018-01-01", 3),
        flight(carrier=None),
        flight("2016-02-29", 7, carrier="q1"),
    ],
    [(HUB, "Q1", "01-01", 12, 3.0, 1), (HUB, "q1", "02-29", 12, 7.0, 1)],
)

example(
    "best_time_by_carrier",
    [
        flight("2018-03-31", 1),
        *(flight("2018-03-01", 1, crs_dep_time=hhmm) for hhmm in (900, 800)),
        flight("2018-03-02", 2),
        flight("2018-04-01", 9),
        flight(carrier=None),
    ],
    [
        ("Q1", 3, 1, "03-01", 8, 1.0, 1),
        ("Q1", 3, 2, "03-01", 9, 1.0, 1),
        ("Q1", 3, 3, "03-31", 12, 1.0, 1),
        ("Q1", 4, 1, "04-01", 12, 9.0, 1),
    ],
)

_YEAR_BOUNDARY_FLIGHTS = [
    flight("2017-12-31", 4, origin_id=1, weather_delay=10),
    flight("2018-01-01", 4, origin_id=1, carrier_delay=10, carrier="Q2"),
    flight("2018-06-01", 0, origin_id=None, carrier=None),
]
_REQUESTS = make_rows(
    "request_id origin_id place_text carrier start_day end_day",
    (1, 1, " alpha ", None, "12-31", "01-01"),
    (2, None, None, None, "01-01", "12-31"),
    (3, 1, "Field", "Q1", "12-31", "01-01"),
    (4, 1, "alpha", None, "01-02", "12-30"),
    (5, 1, "alpha", None, "1-01", "12-31"),
    (6, 7, "nowhere", None, "01-01", "12-31"),
    (7, None, None, None, "06-01", "06-01"),
)

example(
    "best_time_for_requests",
    _YEAR_BOUNDARY_FLIGHTS,
    [
        (1, "01-01", 12, 4.0, 1),
        (3, "12-31", 12, 4.0, 1),
        *((request, "06-01", 12, 0.0, 1) for request in (2, 7)),
        *((request, None, None, None, 0) for request in (4, 5, 6)),
    ],
    trip_requests=_REQUESTS,
)

example(
    "trip_advice_job",
    _YEAR_BOUNDARY_FLIGHTS,
    [
        (1, 1, 2, 1.0, "carrier", "01-01", 12),
        (2, None, 3, 2 / 3, "carrier", "06-01", 12),
        (3, 1, 1, 1.0, "weather", "12-31", 12),
        (4, 1, 0, None, None, None, None),
        (5, 1, 0, None, None, None, None),
        (6, None, 0, None, None, None, None),
        (7, None, 1, 0.0, None, "06-01", 12),
    ],
    trip_requests=_REQUESTS,
    airport_lookup=make_rows(
        "airport_id airport_name", (0, "Alpha Strip"), (1, "Alpha Field")
    ),
)

example(
    "delay_causes",
    [
        flight(origin_id=1, carrier_delay=10, weather_delay=10),
        flight(origin_id=1, carrier_delay=20),
        flight(origin_id=2),
    ],
    [
        (1, "carrier", 30, 2, 0.75),
        (1, "weather", 10, 1, 0.25),
        *((1, cause, 0, 0, 0.0) for cause in ("nas", "security", "late_aircraft")),
        *(
            (2, cause, 0, 0, None)
            for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
        ),
    ],
)

# One degree of longitude at the equator is 69.094094 miles, so airport 4 (1.5 degrees away) is out of range.
example(
    "nearby_better_airports",
    [
        flight(delay=delay, origin_id=origin)
        for origin, delay in {1: 1, 2: 0, 3: 9, 4: 0, 5: 0}.items()
    ],
    [(1, 2, 69.094094, 1.0, 0.0), (3, 2, 69.094094, 1.0, 0.0)],
    airport_versions=make_rows(
        "airport_seq_id airport_id valid_from latitude longitude",
        *(
            (i, i, day("2010-01-01"), 0.0, lon)
            for i, lon in enumerate([179.5, -179.5, 179.5, 178.0, None], 1)
        ),
        (6, 1, day("2011-01-01"), None, 0.0),
    ),
)

example(
    "airport_name_search",
    [flight(origin_id=2)],
    [(1, 2, 2), (2, 2, 3), (3, 0, None), (4, 0, None), (5, 0, None)],
    trip_requests=make_rows(
        "request_id place_text", *enumerate([" alpha ", "beta", None, "a%", " "], 1)
    ),
    airport_lookup=make_rows(
        "airport_id airport_name",
        *[
            (1, "Alpha Field"),
            (2, "ALPHA"),
            (2, "Alpha II"),
            (4, "Beta"),
            (3, "Beta"),
            (None, "Alpha"),
            (5, None),
        ],
    ),
)

example(
    "best_carrier_per_route",
    [
        flight(delay=delay, carrier=carrier)
        for carrier, delays in {
            "A": [5, None],
            "C": [10, 0],
            "B": [0, 10],
            None: [0],
        }.items()
        for delay in delays
    ],
    [(HUB, SPOKE, 3, 5.0, "B", 5.0, 2)],
)

example(
    "city_market_routes",
    [
        flight(
            delay=delay,
            origin_id=origin,
            dest_id=dest,
            origin_market_id=1,
            dest_market_id=market,
        )
        for market, routes in {
            2: [(10, 20, [4]), (11, 21, [4, 4]), (11, 20, [2, 6])],
            None: [(1, 2, [0])],
        }.items()
        for origin, dest, delays in routes
        for delay in delays
    ],
    [(1, 2, 5, 4.0, 3, 11, 20, 4.0)],
)

example(
    "chronically_late_flights",
    [
        *make_flights([99, 99, 99, 99, None], flight_number=1),
        flight("2019-01-01", 99, flight_number=1),
        *make_flights([15, 15, 15, 14, 1], flight_number=2),
        *make_flights([99, 99, 99, 0, 0, 0], flight_number=3),
    ],
    [("Q1", 2, HUB, SPOKE, 2018, 5, 3, 12.0)],
)

example(
    "delay_length_bands",
    [flight(dep_delay=minutes) for minutes in (-100, -1, 0, 14, 180, None)],
    [
        (HUB, -2, 1, 0.2, 1.0),
        (HUB, -1, 1, 0.2, 0.8),
        (HUB, 0, 2, 0.4, 0.6),
        *((HUB, band, 0, 0.0, 0.2) for band in range(1, 12)),
        (HUB, 12, 1, 0.2, 0.2),
    ],
)

example(
    "cancellation_reasons",
    [
        *(flight(cancelled=1, cancellation_code=code) for code in ("A", "a", None)),
        flight("2017-03-31", cancellation_code="B"),
    ],
    [(HUB, 3, 4, 3, 1, 0, 0, 0, 2, 75.0)],
)

example(
    "carrier_monthly_scorecard",
    [
        flight(delay=14, carrier="A", tail_number="N1"),
        flight(delay=None, carrier="A", tail_number="N1", cancelled=1),
        flight("2018-03-01", 0, carrier="B", tail_number="N1"),
        flight("2018-03-31", 15, carrier="B", tail_number="n1"),
        flight(delay=None, carrier="C", diverted=1),
    ],
    [
        ("A", day("2018-03-01"), 2, 1, 0, 1, 50.0, 14.0, 1),
        ("B", day("2018-03-01"), 2, 0, 0, 2, 50.0, 7.5, 1),
        ("C", day("2018-03-01"), 1, 0, 1, 0, 0.0, None, 3),
    ],
)

example(
    "schedule_padding",
    [
        flight(
            carrier=carrier,
            crs_elapsed_time=scheduled,
            actual_elapsed_time=actual,
            arr_delay=delay,
        )
        for carrier, times in {
            "A": [(120, 100, 5)],
            "B": [(100, 110, 15), (0, 1, 0), (9, 1, None)],
        }.items()
        for scheduled, actual, delay in times
    ],
    [("A", 2018, 1, 10.0, 100.0, 0.0), ("B", 2018, 1, -10.0, 0.0, 100.0)],
)

example(
    "delay_rollup",
    [
        *make_flights([10, None], "2018-12-31", origin_state="AA", origin_id=1),
        flight(delay=-5, origin_id=2),
        flight("2019-01-01", 20, origin_state="AA", origin_id=1),
    ],
    [
        ("total", None, None, None, 3, 2, 30, 10.0),
        ("year", 2018, None, None, 2, 1, 10, 5.0),
        ("year", 2019, None, None, 1, 1, 20, 20.0),
        ("state", 2018, "AA", None, 1, 1, 10, 10.0),
        ("state", 2018, None, None, 1, 0, 0, 0.0),
        ("state", 2019, "AA", None, 1, 1, 20, 20.0),
        ("airport", 2018, "AA", 1, 1, 1, 10, 10.0),
        ("airport", 2018, None, 2, 1, 0, 0, 0.0),
        ("airport", 2019, "AA", 1, 1, 1, 20, 20.0),
    ],
)

example(
    "weekday_hour_delays",
    [
        *make_flights(
            [*range(10), None], "2018-03-11", crs_dep_time=2400, day_of_week=1
        ),
        flight(crs_dep_time=2401),
    ],
    [(HUB, 7, 0, 10, 90.0, 4.5, 9)],
)

example(
    "airport_year_over_year",
    [
        flight(f"{year}-12-31", delay, origin_id=origin)
        for origin, delays in {1: [5, 0, None, 5], 2: [0, 0]}.items()
        for year, delay in enumerate(delays, 2016)
    ],
    [
        (1, 2016, 1, 100.0, 2, None, None),
        (2, 2016, 1, 0.0, 1, None, None),
        (1, 2017, 1, 0.0, 1, 100.0, 1),
        (2, 2017, 1, 0.0, 1, 0.0, 0),
        (1, 2019, 1, 100.0, 1, None, None),
    ],
)

example(
    "rolling_airport_delay",
    [
        flight(f"2018-01-{date:02d}", delay)
        for date, delay in {1: 10, 7: -4, 8: 20, 9: None, 29: 0}.items()
    ],
    [
        (HUB, day("2018-01-01"), 1, 10.0, 1, 10.0),
        (HUB, day("2018-01-07"), 2, 5.0, 2, 5.0),
        (HUB, day("2018-01-08"), 2, 10.0, 3, 10.0),
        (HUB, day("2018-01-29"), 1, 0.0, 3, 20 / 3),
    ],
)

example(
    "disruption_spells",
    [
        flight("2017-12-31", 1),
        *(
            flight(f"2018-01-0{date}", delay)
            for date, delays in enumerate([[2, 3, -9], [5, 0], [5], [None], [5]], 1)
            for delay in delays
        ),
    ],
    [(HUB, day("2017-12-31"), day("2018-01-01"), 2, 4, 6)],
)

example(
    "abnormal_airport_days",
    [
        flight(f"201{i}-03-0{i}", delay, origin_id=origin)
        for origin, max_delay in {1: 12, 2: 13}.items()
        for i, delay in enumerate([-7, 2, 4, 6, max_delay, None], 1)
    ],
    [(2, day("2015-03-05"), 1, 13.0, 4.0, 12.0)],
)

example(
    "airport_delay_correlation",
    [
        flight(f"2018-03-{i:02d}", delay, origin_id=origin)
        for i in range(1, 31)
        for origin, delay in enumerate([i, 60 - 2 * i, 5, i if i < 30 else None], 1)
    ],
    [(1, 2, 30, -1.0), (1, 3, 30, None), (2, 3, 30, None)],
)

example(
    "analysis_row_coverage",
    [
        flight(),
        flight(diverted=1, arr_delay_minutes=None),
        *(
            flight(**{column: None})
            for column in ("dep_time", "dest_id", "flight_date")
        ),
    ],
    [(2018, 4, 3, 3, 2, 1), (None, 1, 0, 0, 0, 0)],
)

example(
    "column_fill_by_year",
    [
        *(flight(carrier=carrier) for carrier in ("", " ", None, "Q1")),
        flight(flight_date=None),
    ],
    [
        (2018, "carrier", 4, 2, 0.5),
        (2018, "air_time", 4, 4, 0.0),
        (None, "carrier", 1, 0, 1.0),
        (None, "air_time", 1, 1, 0.0),
    ],
    where="column_name IN ('carrier', 'air_time')",
)

_LEAP_MONTH_LINES = [
    HEADER,
    *[to_csv_line(flight("2016-02-29"))] * 2,
    to_csv_line(flight("2016-03-01")),
    "",
    "cut",
]

example(
    "monthly_file_coverage",
    [],
    [(2009, 1, 0, 0, 0, 31), (2016, 2, 2, 4, 2, 28)],
    where="n_files > 0 OR file_year = 2009 AND file_month = 1",
    flight_lines=make_rows(
        "file_path line_no line_text",
        *(
            ("a/m_2016_2.csv", line_no, line)
            for line_no, line in enumerate(_LEAP_MONTH_LINES, 1)
        ),
        ("b/m_2016_2.csv", 1, HEADER),
        ("a/m_2016_02.csv", 1, HEADER),
    ),
)

example(
    "airport_lookup_gaps",
    [flight(origin_id=a, dest_id=b) for a, b in [(1, 2), (1, 3), (None, 3)]],
    [
        (1, 2, 0, 1, 1, "ok"),
        (2, 0, 1, 2, 1, "repeated"),
        (3, 0, 2, 0, 0, "unnamed"),
        (4, 0, 0, 1, 1, "unused"),
    ],
    airport_lookup=make_rows(
        "airport_id airport_name",
        (1, "A"),
        (2, "B"),
        (2, "B"),
        (3, None),
        (4, "D"),
        (None, "X"),
    ),
)

# The only test-set flight is 500 minutes late. The regression predicts 16.454768; the average baseline predicts 15.
example(
    "forecast_backtest",
    [*FORECAST_EXAMPLE, flight("2019-03-11", 7)],
    [(HUB, "regression", 1, 483.545232, 483.545232), (HUB, "average", 1, 485.0, 485.0)],
)

# Training on the point (1, 1) with step size s gives w = 1 - (1 - s)(1 - s / sqrt 2)..., over two iterations
# (nine at the largest step size). The error is 18 w.
example(
    "forecast_step_search",
    [
        flight("2001-03-10", 1, dep_time=0),
        *make_flights([0, None], dep_time=0),
        flight("2018-03-11", 9),
        flight("2019-03-10", 9),
    ],
    [
        ("0.0001", 1, 1, 0.003073),
        ("0.0003", 1, 1, 0.009217),
        ("0.001", 1, 1, 0.030715),
        ("0.003", 1, 1, 0.252499),
    ],
)

example(
    "profile_walk_forward",
    [
        *make_flights([10, -4], "2016-03-10"),
        flight("2017-03-10", 15),
        flight("2018-03-10", 4),
        flight("2018-03-10", 90, arr_delay_minutes=None),
        flight("2018-03-11", 90),
    ],
    [(HUB, 2017, 1, 5.0, 15.0, 10.0), (HUB, 2018, 1, 10.0, 4.0, 6.0)],
)

example(
    "flight_times_utc",
    [
        flight(crs_dep_time=2400, dep_delay=-5, crs_elapsed_time=60),
        flight("2017-12-31"),
        flight("2018-03-09", crs_dep_time=1260),
    ],
    [
        (
            1,
            60,
            parse_utc("2018-03-10 23:00"),
            parse_utc("2018-03-10 22:55"),
            parse_utc("2018-03-11 00:00"),
            None,
        ),
        (2, None, None, None, None, None),
        (3, -420, None, None, None, None),
    ],
    airport_versions=make_rows(
        "airport_seq_id airport_id valid_from utc_offset_minutes",
        (9, HUB, day("2018-01-01"), -420),
        (3, HUB, day("2018-03-10"), 60),
        (2, HUB, day("2018-03-10"), 0),
    ),
)

example(
    "airport_code_history",
    [
        flight(f"2018-03-0{date}", origin_id=origin, origin_code=code)
        for origin, history in {
            1: [(1, "A"), (2, None), (5, "B"), (5, "A"), (6, "B"), (7, "A")],
            2: [(1, "B")],
        }.items()
        for date, code in history
    ],
    [
        (1, day("2018-03-01"), day("2018-03-05"), "A", 2, False),
        (1, day("2018-03-06"), day("2018-03-06"), "B", 1, True),
        (1, day("2018-03-07"), day("2018-03-07"), "A", 1, False),
        (2, day("2018-03-01"), day("2018-03-01"), "B", 1, True),
    ],
)

example(
    "departure_congestion",
    [
        *[flight(delay=10, crs_dep_time=2330, taxi_out=5, record_id=0)] * 2,
        flight(delay=None, crs_dep_time=2400),
        flight("2018-03-11", 20, crs_dep_time=30),
        flight("2018-03-11", None, crs_dep_time=101),
    ],
    [(HUB, 0, 1, None, None), (HUB, 1, 2, 15.0, 5.0), (HUB, 2, 1, None, None)],
)

example(
    "peak_departure_backlog",
    [
        flight(delay=90, crs_dep_time=2300),
        *(
            flight("2018-03-11", delay, crs_dep_time=hhmm)
            for hhmm, delay in {10: 20, 11: None, 30: 5, 34: 1}.items()
        ),
    ],
    [(HUB, day("2018-03-10"), 1, 1, 2300), (HUB, day("2018-03-11"), 3, 2, 10)],
)

example(
    "diversion_airports",
    [
        flight(diverted=1, div_reached_dest=1, div_arr_delay=100)
        | {"div1_airport_id": 7, "div1_total_gtime": 10, "div2_airport_id": 7},
        flight(
            diverted=1,
            div1_airport_id=7,
            div1_total_gtime=5,
            div_reached_dest=0,
            div_arr_delay=999,
        ),
        flight(diverted=1, div5_airport_id=8, div_reached_dest=1),
        flight(diverted=0, div1_airport_id=9),
    ],
    [(SPOKE, 7, 3, 15, 2, 1, 100.0), (SPOKE, 8, 1, 0, 1, 1, None)],
)

_OPERATED = {"cancelled": 0, "diverted": 0}

example(
    "cancelled_flight_waits",
    [
        flight(crs_dep_time=2400, cancelled=1),
        flight("2018-03-11", crs_dep_time=5, dep_delay=-5, carrier="Q2", **_OPERATED),
        flight(crs_dep_time=2300, dep_delay=60, carrier="Q2", **_OPERATED),
        flight("2018-03-13", crs_dep_time=0, dep_delay=0, **_OPERATED),
        flight("2018-03-11", dep_delay=0, cancelled=0, diverted=1),
        flight("2018-03-11", dep_delay=None, **_OPERATED),
        flight("2018-03-14", cancelled=1),
        flight(crs_dep_time=2359, dep_delay=0, **_OPERATED),
    ],
    [(1, 2, 0, 4, 2880), (7, None, None, None, None)],
)


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single query leaves most cores idle. Yield futures by name."""
    queries = get_named_queries()

    def run_query(name, session, data_dir):
        tables, where, _ = _EXAMPLES[name]
        return (
            queries[name](session, made_up.write_tables(data_dir, **tables))
            .filter(where)
            .toArrow()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            run_query, name, spark.newSession(), tmp_path_factory.mktemp(name)
        )
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


def _non_float_sort_key(row: tuple) -> str:
    return str([value for value in row if not isinstance(value, float)])


@pytest.mark.parametrize("name", _EXAMPLES)
def test_query_returns_expected_rows(running, name):
    actual = sorted(
        (tuple(row.values()) for row in running[name].result().to_pylist()),
        key=_non_float_sort_key,
    )
    expected = sorted(_EXAMPLES[name][2], key=_non_float_sort_key)
    assert actual == [
        tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
