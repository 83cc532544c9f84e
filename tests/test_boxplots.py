"""Test box plot statistics against worked examples."""

import pytest

from gatehold.plans.boxplots.destinations import destination_boxplot
from gatehold.plans.boxplots.routes import route_boxplot
from tests import made_up
from tests.made_up import HUB, SPOKE, day, flight

# Each case is (delays, variant, expected), where expected is (min, max, median, q1, q3, mean, count, fence, outliers).
EXAMPLES = [
    ([1, 2, 3, 4], "all", (1, 4, 3, 2, 4, 2.5, 4, 7, [])),
    ([1, 2, 3, 4, 7, None], "delayed", (1, 7, 3, 2, 4, 3.4, 5, 7, [])),
    ([0, 0, 0, 0, 30], "all", (0, 30, 0, 0, 0, 6, 5, 0, [30])),
    ([0, 0, 0, 0, 30], "delayed", (30, 30, 30, 30, 30, 30, 1, 30, [])),
    ([-2, 0], "all", (-2, 0, 0, -2, 0, -1, 2, 3, [])),
    ([-2, 0], "delayed", (0, 0, 0, 0, 0, 0, 0, 0, [])),
    (
        [0, 2, 4, 6, 8, 10, 12, 100, 100],
        "all",
        (0, 100, 8, 4, 12, pytest.approx(242 / 9), 9, 24, [100, 100]),
    ),
    (
        [0, 2, 4, 6, 8, 10, 12, 100, 100],
        "delayed",
        (2, 100, 10, 6, 100, 30.25, 8, 241, []),
    ),
    ([None], "all", None),
]


def test_quartiles_fences_and_outliers(spark):
    dates = [f"2018-01-{n + 1:02d}" for n in range(len(EXAMPLES))]
    rows = [
        flight(date, delay)
        for date, (delays, _, _) in zip(dates, EXAMPLES)
        for delay in delays
    ]
    return_flight = flight(dates[0], 999, origin_id=SPOKE, dest_id=HUB)
    plots = route_boxplot(
        made_up.flights(spark, [*rows, return_flight]), HUB, SPOKE, 2018
    )
    stats_by_key = {row[:2]: row[2:] for row in plots.collect()}
    for date, (_, variant, expected) in zip(dates, EXAMPLES):
        assert stats_by_key.get((day(date), variant)) == expected


def test_top_k_destinations_are_selected_before_joining_airport_names(spark):
    delays = {
        1: [0, 0, 0, 0],
        2: [5, 10, 15],
        3: [0, 20],
        4: [30, 40],
        5: [50, None, None, None, None],
    }
    flights = made_up.flights(
        spark, (flight(delay=d, dest_id=dest) for dest in delays for d in delays[dest])
    )
    names = {1: "Alpha", 3: "Alpha", 4: "Delta", 5: "Echo"}
    airports = spark.createDataFrame(
        list(names.items()), "airport_id bigint, airport_name string"
    )
    plots = destination_boxplot(flights, airports, HUB, day("2018-03-10"), k=3)
    assert sorted(
        plots.select(
            "dest_id", "airport_name", "variant", "n_flights", "upper_fence"
        ).collect()
    ) == [
        (1, "Alpha", "all", 4, 0),
        (1, "Alpha", "delayed", 0, 0),
        (3, "Alpha", "all", 2, 50),
        (3, "Alpha", "delayed", 1, 20),
    ]
