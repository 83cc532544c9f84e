"""Synthetic flight records with known expected results."""

from tests.made_up import flight

PROFILE_EXAMPLE = [
    flight("2016-02-29", 5),
    flight("2016-03-10", 0),
    flight("2016-03-10", 10),
    flight("2016-03-10", 20),
    flight("2017-03-10", 60),
    flight("2017-03-10", 90, arr_delay_minutes=None),
    flight("2018-03-10", 0),
    flight("2018-03-10", None),
    flight("2018-03-10", -3, origin_id=9999),
]

FORECAST_EXAMPLE = [
    flight("2016-03-10", 10, dep_time=600),
    flight("2017-03-10", 0, dep_time=1200),
    flight("2017-03-10", 30, dep_time=1800),
    flight("2018-03-10", 20, dep_time=2400),
    flight("2019-03-10", 500),
    flight("2018-03-10", 500, dep_time=None),
]
